-- with: lines_as_of = lines_to_date
-- with: forecast_days = week_and_month_days
-- with: segmented_customers
-- with: clean_feed_lines
WITH live_purchases AS (
    SELECT
        strategic_segment, customer_id,
        ceil(epoch(min(invoice_date) - as_of) / (7 * 86400))::INT AS week_no
    FROM clean_feed_lines
    JOIN segmented_customers USING (customer_id)
    WHERE invoice_no IS NOT NULL AND invoice_date > as_of
    GROUP BY strategic_segment, customer_id, invoice_no, as_of
),
expected AS (
    SELECT
        strategic_segment,
        (days // 7)::INT AS week_no,
        sum(prob_alive * purchases) AS so_far,
        so_far - lag(so_far) OVER (PARTITION BY strategic_segment ORDER BY days)
            AS expected_purchases
    FROM segmented_customers
    JOIN purchase_curves USING (frequency, t_days)
    WHERE days % 7 = 0
    GROUP BY strategic_segment, days
)
SELECT
    strategic_segment, week_no,
    count(customer_id) AS actual_purchases,
    count(DISTINCT customer_id) AS buyers,
    expected_purchases
FROM expected
LEFT JOIN live_purchases USING (strategic_segment, week_no)
WHERE week_no BETWEEN 1 AND (SELECT max(week_no) FROM live_purchases)
GROUP BY ALL
