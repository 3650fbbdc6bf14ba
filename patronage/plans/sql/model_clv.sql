-- with: model_values
SELECT
    customer_id, predicted_avg_value, bgnbd_clv,
    CASE
        WHEN bgnbd_clv <= quantile_cont(bgnbd_clv, 0.25) OVER () THEN 'Low Value'
        WHEN bgnbd_clv <= quantile_cont(bgnbd_clv, 0.5) OVER () THEN 'Mid Value'
        WHEN bgnbd_clv <= quantile_cont(bgnbd_clv, 0.75) OVER () THEN 'High Value'
        ELSE 'Top Value'
    END AS clv_segment
FROM model_values
