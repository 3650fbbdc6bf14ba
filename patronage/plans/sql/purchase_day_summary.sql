-- with: order_values
WITH dated AS (
    SELECT *, invoice_date::DATE AS day, min(day) OVER (PARTITION BY customer_id) AS first_day
    FROM order_values
)
SELECT
    customer_id,
    count(DISTINCT day) - 1 AS frequency,
    max(day) - first_day AS recency,
    split_at::DATE - first_day AS t_days,
    coalesce(sum(order_value) FILTER (day > first_day) / frequency, 0) AS monetary,
    count(DISTINCT invoice_no) - 1 AS invoice_frequency
FROM dated
JOIN period_bounds ON first_day < split_at::DATE
GROUP BY customer_id, first_day, split_at
