-- with: invoiced_lines
-- with: period_bounds
SELECT
    invoice_no,
    count(DISTINCT customer_id) AS customer_count,
    count(DISTINCT invoice_date) AS date_count,
    count(*) AS line_count,
    sum(order_revenue) AS revenue,
    min(invoice_date) AS first_date,
    max(invoice_date) AS last_date,
    first_date <= split_at AND last_date > split_at AS crosses_split
FROM invoiced_lines, period_bounds
GROUP BY invoice_no, split_at
HAVING customer_count > 1 OR date_count > 1
