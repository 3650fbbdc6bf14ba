-- with: holdout_predictions
WITH pool AS (
    SELECT true AS is_actual, actual_future_purchases::DOUBLE AS value FROM holdout_predictions
    UNION ALL
    SELECT false, predicted_purchases FROM holdout_predictions
),
bins AS (
    SELECT last_bin, unnest(range(last_bin + 1)) AS purchases
    FROM (SELECT floor(quantile_cont(value, 0.95))::BIGINT AS last_bin FROM pool)
)
SELECT
    purchases,
    count(*) FILTER (is_actual) AS actual_customers,
    count(*) FILTER (NOT is_actual) AS predicted_customers
FROM bins
LEFT JOIN pool
    ON value BETWEEN purchases - 0.5e0 AND purchases + 0.5e0
    AND (value < purchases + 0.5e0 OR purchases = last_bin)
GROUP BY purchases
