-- with: feed_lines
SELECT
    invoice_date::DATE AS sale_date,
    country,
    count(*) AS raw_lines,
    count(*) FILTER (is_clean) AS clean_lines,
    count(DISTINCT customer_id) FILTER (is_clean) AS customers,
    coalesce(sum(order_revenue) FILTER (is_clean), 0) AS revenue,
    count(*) FILTER (is_clean AND posted_at > invoice_date + INTERVAL 24 HOUR) AS late_lines
FROM feed_lines
WHERE invoice_date IS NOT NULL
GROUP BY ALL
