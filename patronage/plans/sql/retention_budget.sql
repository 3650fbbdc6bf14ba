-- with: segmented_customers
SELECT
    strategic_segment,
    count(*) AS customers,
    sum(bgnbd_clv) AS retention_ceiling,
    retention_ceiling / customers AS retention_per_customer,
    sum(clv_if_alive - bgnbd_clv) AS win_back_ceiling,
    win_back_ceiling / customers AS win_back_per_customer
FROM segmented_customers
GROUP BY strategic_segment
