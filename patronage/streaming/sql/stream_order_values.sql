-- with: clean_feed_lines
SELECT
    customer_id, invoice_no, invoice_date,
    sum(order_revenue) AS order_value,
    count(*) AS line_count,
    max(posted_at) AS last_posted_at
FROM clean_feed_lines
WHERE invoice_no IS NOT NULL AND invoice_date IS NOT NULL
GROUP BY ALL
