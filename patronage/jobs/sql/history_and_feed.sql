-- The clean lines of the history and of the feed. Those of the history have no batch_no.
-- with: clean_invoice_lines
-- with: clean_feed_lines
SELECT customer_id, invoice_no, invoice_date, order_revenue, batch_no FROM clean_feed_lines
UNION ALL
SELECT customer_id, invoice_no, invoice_date, order_revenue, NULL FROM clean_invoice_lines
