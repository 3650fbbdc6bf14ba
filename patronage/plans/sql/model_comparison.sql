-- with: segmented_customers
SELECT
    count(*) AS customers,
    coalesce(sum(simple_clv_npv), 0) AS simple_total,
    coalesce(sum(bgnbd_clv), 0) AS model_total,
    simple_total - model_total AS difference,
    difference / nullif(simple_total, 0) AS overestimate_share
FROM segmented_customers
