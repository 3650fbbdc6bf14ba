-- with: segmented_customers
SELECT
    strategic_segment, month_no,
    sum(prob_alive * in_month) AS expected_purchases,
    sum(prob_alive * in_month * predicted_avg_value) AS expected_revenue,
    0.4e0 * expected_revenue / pow(1 + 0.1e0 / 12, month_no) AS discounted_margin,
    sum(discounted_margin) OVER (PARTITION BY strategic_segment ORDER BY month_no) AS cumulative_clv
FROM segmented_customers
JOIN monthly_purchases USING (frequency, t_days)
GROUP BY strategic_segment, month_no
