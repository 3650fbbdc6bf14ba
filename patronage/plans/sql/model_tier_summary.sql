-- with: model_clv
-- with: purchase_forecast
SELECT
    clv_segment,
    list_position(['Low Value', 'Mid Value', 'High Value', 'Top Value'], clv_segment) AS tier_order,
    count(*) AS customers,
    avg(bgnbd_clv) AS avg_clv,
    sum(bgnbd_clv) AS total_clv,
    avg(prob_alive) AS avg_prob_alive,
    avg(predicted_purchases) AS avg_pred_purchases
FROM model_clv
JOIN purchase_forecast USING (customer_id)
GROUP BY clv_segment
