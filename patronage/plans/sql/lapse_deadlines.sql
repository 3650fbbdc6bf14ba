-- with: model_values
SELECT
    customer_id, prob_alive, bgnbd_clv,
    t_days - recency AS days_silent,
    (60 + recency) * pow((frequency + 1.5e0) / 0.6e0, 1 / (frequency + 0.8e0)) - 60 - t_days
        AS days_left
FROM model_values
WHERE frequency > 0 AND prob_alive > 0.5
