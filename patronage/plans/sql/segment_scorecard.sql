-- with: segmented_customers
SELECT
    strategic_segment, segment_order,
    count(customer_id) AS customers,
    customers / nullif(sum(customers) OVER (), 0) AS share_of_base,
    avg(bgnbd_clv) AS avg_clv,
    coalesce(sum(bgnbd_clv), 0) AS total_clv,
    total_clv / nullif(sum(total_clv) OVER (), 0) AS share_of_portfolio,
    avg(prob_alive) AS avg_prob_alive
FROM (VALUES ('Champions', 1), ('At Risk', 2), ('Rising Stars', 3), ('Dormant', 4))
    AS segments(strategic_segment, segment_order)
LEFT JOIN segmented_customers USING (strategic_segment)
GROUP BY strategic_segment, segment_order
