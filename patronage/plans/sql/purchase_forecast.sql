-- with: model_values
SELECT customer_id, frequency, recency, t_days, prob_alive, predicted_purchases FROM model_values
