-- with: forecast_points = own_month_ends
-- with: purchase_curves
-- with: alive_chances
-- with: home_countries
-- with: order_values
WITH members AS (
    SELECT * FROM alive_chances JOIN home_countries USING (customer_id)
), expected AS (
    SELECT
        home_country, range::INT AS month_no, count(*) AS customers,
        sum(prob_alive * purchases * 6 * (500 + frequency * monetary) / (6 * frequency + 3))
            AS so_far,
        so_far - lag(so_far, 1, 0) OVER (PARTITION BY home_country ORDER BY range)
            AS expected_revenue
    FROM members JOIN purchase_curves USING (frequency, t_days), range(1, 37)
    WHERE days = greatest(30 * range - t_days, 0)
    GROUP BY home_country, range
), realised AS (
    SELECT
        home_country AS market,
        date_sub('day', first_purchase, invoice_date) // 30 + 1 AS month,
        sum(order_value) AS revenue
    FROM order_values JOIN members USING (customer_id)
    GROUP BY ALL
)
SELECT
    home_country, month_no, customers, coalesce(revenue, 0) AS realised_revenue, expected_revenue,
    sum(0.4e0 * (realised_revenue + expected_revenue) / pow(1 + 0.1e0 / 12, month_no))
        OVER (PARTITION BY home_country ORDER BY month_no) / customers AS break_even_cost
FROM expected
LEFT JOIN realised ON market IS NOT DISTINCT FROM home_country AND month = month_no
