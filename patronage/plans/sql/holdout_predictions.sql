-- with: model_values
-- with: holdout_outcomes
SELECT
    customer_id, actual_future_purchases, predicted_purchases,
    avg(actual_future_purchases) OVER () AS actual_mean,
    avg(predicted_purchases) OVER () AS pred_mean,
    max(greatest(actual_future_purchases, predicted_purchases)) OVER () AS axis_max
FROM model_values
JOIN holdout_outcomes USING (customer_id)
