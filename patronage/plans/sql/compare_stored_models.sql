-- with: wanted_forecasts = customers_under_stored_models
-- with: forecast_points = distinct_forecast_points
-- with: purchase_curves
WITH parts AS (
    SELECT
        *,
        lgamma(r + frequency) - lgamma(r) + r * ln(alpha) + lgamma(a + b)
            + lgamma(b + frequency) - lgamma(b) - lgamma(a + b + frequency) AS common,
        -(r + frequency) * ln(alpha + t_days) AS stayed,
        if(
            frequency > 0,
            ln(a / (b + frequency - 1)) - (r + frequency) * ln(alpha + recency),
            '-inf'
        ) AS gone
    FROM wanted_forecasts
    JOIN purchase_curves USING (r, alpha, a, b, frequency, t_days, days)
),
scored AS (
    SELECT
        *,
        common + greatest(stayed, gone) + ln(1 + exp(-abs(stayed - gone))) AS log_likelihood,
        purchases / (1 + exp(gone - stayed)) AS predicted
    FROM parts
)
SELECT
    model_id,
    avg(log_likelihood) AS mean_log_likelihood,
    avg(predicted) AS pred_mean,
    avg(abs(actual_future_purchases - predicted)) AS mae,
    sqrt(avg(pow(actual_future_purchases - predicted, 2))) AS rmse
FROM scored
GROUP BY model_id
