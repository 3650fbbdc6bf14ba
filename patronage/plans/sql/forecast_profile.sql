-- with: model_values
SELECT
    count(*) AS customers,
    avg(predicted_purchases) AS avg_predicted_purchases,
    avg(prob_alive) AS avg_prob_alive,
    count(*) FILTER (prob_alive > 0.5) AS likely_alive,
    likely_alive / nullif(customers, 0) AS likely_alive_share
FROM model_values
