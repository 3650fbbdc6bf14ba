-- with: invoiced_lines
WITH lines AS (
    SELECT
        customer_id, order_revenue,
        date_trunc('month', invoice_date)::DATE AS sale_month,
        min(sale_month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM invoiced_lines
),
grid AS (
    SELECT
        cohort_month,
        unnest(range(
            date_diff('month', cohort_month, (SELECT max(sale_month) FROM lines)) + 1
        ))::INT AS month_offset,
        count(DISTINCT customer_id) AS cohort_size
    FROM lines
    GROUP BY cohort_month
)
SELECT
    cohort_month, month_offset, cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention,
    coalesce(sum(order_revenue), 0) AS revenue,
    0.4e0 * sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month_offset) / cohort_size
        AS cumulative_margin_per_customer
FROM grid
LEFT JOIN (SELECT *, date_diff('month', cohort_month, sale_month) AS month_offset FROM lines)
    USING (cohort_month, month_offset)
GROUP BY cohort_month, month_offset, cohort_size
