-- with: segmented_customers
SELECT
    customer_id, simple_clv_npv, orders_per_year, simple_segment, age_years,
    bgnbd_clv, prob_alive, predicted_purchases, predicted_avg_value,
    frequency, recency, t_days, monetary, strategic_segment
FROM segmented_customers
