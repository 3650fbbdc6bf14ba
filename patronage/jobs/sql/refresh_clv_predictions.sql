-- with: lines_as_of = lines_before_and_after_feed
-- with: segmented_customers
SELECT
    customer_id, fresh.simple_clv_npv, fresh.bgnbd_clv, fresh.prob_alive, fresh.strategic_segment,
    previous.bgnbd_clv AS previous_clv,
    previous.strategic_segment AS previous_segment,
    CASE
        WHEN previous_segment IS NULL THEN 'new'
        WHEN previous_segment <> fresh.strategic_segment THEN 'moved'
        ELSE 'same'
    END AS change_kind
FROM (SELECT * FROM segmented_customers WHERE version = 'new') AS fresh
LEFT JOIN (SELECT * FROM segmented_customers WHERE version = 'old') AS previous USING (customer_id)
