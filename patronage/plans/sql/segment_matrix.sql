-- with: segmented_customers
SELECT
    customer_id, simple_clv_npv, bgnbd_clv, strategic_segment,
    count(*) OVER (PARTITION BY strategic_segment) AS segment_size,
    simple_median, model_median,
    least(quantile_cont(simple_clv_npv, 0.95) OVER (), quantile_cont(bgnbd_clv, 0.95) OVER ())
        AS agreement_limit
FROM segmented_customers
