-- with: forecast_days = holdout_and_month_days
-- with: purchase_curves
-- with: alive_chances
-- with: holdout_outcomes
SELECT
    least(frequency, 7)::INT AS frequency_group,
    count(*) AS customers,
    avg(actual_future_purchases) AS actual_mean,
    avg(prob_alive * purchases) AS pred_mean,
    avg((actual_future_purchases > 0)::INT) AS actual_buyer_share,
    avg(prob_alive * (1 - pow((60 + t_days) / (60 + t_days + days), 0.8e0 + frequency)))
        AS pred_buyer_share
FROM alive_chances
JOIN holdout_outcomes USING (customer_id)
JOIN purchase_curves USING (frequency, t_days)
WHERE days = (SELECT holdout_days FROM period_bounds)
GROUP BY ALL
