-- with: invoiced_lines
-- with: period_bounds
SELECT
    customer_id, invoice_no, invoice_date,
    sum(order_revenue) AS order_value,
    count(*) AS line_count
FROM invoiced_lines
WHERE invoice_date <= (SELECT split_at FROM period_bounds)
GROUP BY ALL
