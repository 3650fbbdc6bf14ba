-- with: segmented_customers
-- with: holdout_contacts
-- with: invoiced_lines
WITH holdout_orders AS (
    SELECT customer_id, invoice_no, invoice_date, sum(order_revenue) AS order_value
    FROM invoiced_lines
    WHERE invoice_date > (SELECT split_at FROM period_bounds)
    GROUP BY ALL
),
credited AS (
    SELECT contact_id, order_value
    FROM holdout_orders
    JOIN holdout_contacts USING (customer_id)
    WHERE invoice_date BETWEEN sent_at AND sent_at + INTERVAL 14 DAY
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, invoice_no, invoice_date ORDER BY sent_at DESC, contact_id DESC
    ) = 1
)
SELECT
    strategic_segment, channel,
    count(*) AS contacts,
    count(order_count) AS converted_contacts,
    sum(if(isfinite(contact_cost), contact_cost, 0)) AS total_cost,
    coalesce(sum(order_count), 0)::BIGINT AS credited_orders,
    coalesce(sum(revenue), 0) AS credited_revenue
FROM holdout_contacts
JOIN segmented_customers USING (customer_id)
LEFT JOIN (
    SELECT contact_id, count(*) AS order_count, sum(order_value) AS revenue
    FROM credited
    GROUP BY ALL
) USING (contact_id)
GROUP BY ALL
