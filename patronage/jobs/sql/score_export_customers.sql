-- with: lines_as_of = export_lines_to_date
-- with: model_values
SELECT
    customer_id, frequency, recency, t_days, monetary,
    prob_alive, predicted_purchases, predicted_avg_value, bgnbd_clv
FROM model_values
