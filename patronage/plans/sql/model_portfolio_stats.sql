-- with: model_values
SELECT
    count(*) AS customers,
    avg(bgnbd_clv) AS avg_clv,
    coalesce(sum(bgnbd_clv), 0) AS total_clv,
    median(bgnbd_clv) AS median_clv
FROM model_values
