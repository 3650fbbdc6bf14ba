-- with: binned_values = values_below_tail
-- with: equal_width_bins
SELECT
    * EXCLUDE (population),
    (SELECT avg(bgnbd_clv) FROM model_values) AS mean_clv,
    (SELECT median(bgnbd_clv) FROM model_values) AS median_clv
FROM equal_width_bins
