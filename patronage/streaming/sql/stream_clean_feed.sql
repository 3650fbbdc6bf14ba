-- with: clean_feed_lines
SELECT line_id, invoice_no, customer_id, invoice_date, quantity, unit_price, order_revenue
FROM clean_feed_lines
