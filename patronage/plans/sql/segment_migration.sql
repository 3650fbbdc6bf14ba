-- with: lines_as_of = lines_at_month_starts
-- with: segmented_customers
SELECT
    present.version AS snapshot_date,
    coalesce(earlier.strategic_segment, 'New') AS from_segment,
    present.strategic_segment AS to_segment,
    count(*) AS customers,
    coalesce(sum(earlier.bgnbd_clv), 0) AS clv_before,
    sum(present.bgnbd_clv) AS clv_after
FROM segmented_customers AS present
LEFT JOIN segmented_customers AS earlier
    ON earlier.customer_id = present.customer_id
    AND earlier.as_of = present.as_of - INTERVAL 1 MONTH
GROUP BY ALL
