-- with: model_values
-- with: holdout_outcomes
SELECT
    least(frequency, 7)::INT AS frequency_group,
    count(*) AS buyers,
    avg(holdout_revenue / actual_future_purchases) AS actual_mean,
    avg(predicted_avg_value) AS pred_mean,
    avg(abs(holdout_revenue / actual_future_purchases - predicted_avg_value)) AS model_mae,
    avg(abs(holdout_revenue / actual_future_purchases - monetary)) AS past_mae
FROM model_values
JOIN holdout_outcomes USING (customer_id)
WHERE actual_future_purchases > 0
GROUP BY ALL
