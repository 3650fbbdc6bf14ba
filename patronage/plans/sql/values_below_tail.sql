-- Model values up to their 95th percentile, once for each binning.
-- with: model_values
SELECT 'All' AS population, unnest([50, 40]) AS bin_count, bgnbd_clv AS value
FROM model_values
WHERE bgnbd_clv <= (SELECT quantile_cont(bgnbd_clv, 0.95) FROM model_values)
