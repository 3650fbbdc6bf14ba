-- with: wanted_forecasts = requested_forecasts
-- with: forecast_points = distinct_forecast_points
-- with: monthly_purchases
WITH scores AS (
    SELECT
        request_id,
        if(frequency = 0, 1, 1 / (
            1 + a / (b + frequency - 1) * pow((alpha + t_days) / (alpha + recency), r + frequency)
        )) AS prob_alive,
        prob_alive * purchases AS predicted_purchases,
        p * (v + frequency * monetary) / nullif(p * frequency + q - 1, 0) AS predicted_avg_value,
        0.4e0 * predicted_avg_value * prob_alive * discounted AS bgnbd_clv
    FROM vetted_requests
    JOIN purchase_curves USING (r, alpha, a, b, frequency, t_days, days)
    JOIN (
        SELECT
            r, alpha, a, b, frequency, t_days,
            sum(in_month / pow(1 + 0.1e0 / 12, month_no)) AS discounted
        FROM monthly_purchases
        GROUP BY ALL
    ) USING (r, alpha, a, b, frequency, t_days)
    WHERE status = 'ok'
)
SELECT request_id, model_id, customer_ref, status, scores.* EXCLUDE (request_id)
FROM vetted_requests
LEFT JOIN scores USING (request_id)
