-- What each summarised customer bought after the split.
-- with: summaries
-- with: invoiced_lines
SELECT
    customer_id,
    count(DISTINCT invoice_no) AS actual_future_purchases,
    coalesce(sum(order_revenue), 0) AS holdout_revenue
FROM summaries
LEFT JOIN (
    SELECT * FROM invoiced_lines WHERE invoice_date > (SELECT split_at FROM period_bounds)
) USING (customer_id)
GROUP BY ALL
