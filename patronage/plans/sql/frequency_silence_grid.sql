-- with: model_values
-- with: holdout_outcomes
SELECT
    least(frequency, 7)::INT AS frequency_group,
    ((t_days - recency) // 30)::INT AS months_silent,
    count(*) AS customers,
    avg(prob_alive) AS avg_prob_alive,
    avg(predicted_purchases) AS avg_predicted_purchases,
    avg(actual_future_purchases) AS avg_actual_purchases,
    sum(bgnbd_clv) AS total_clv
FROM model_values
JOIN holdout_outcomes USING (customer_id)
GROUP BY ALL
