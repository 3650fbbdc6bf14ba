-- The clean lines that belong to an order.
-- with: clean_invoice_lines
SELECT * FROM clean_invoice_lines WHERE invoice_no IS NOT NULL AND invoice_date IS NOT NULL
