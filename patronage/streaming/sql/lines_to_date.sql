-- The history's clean lines as of the latest of them.
-- with: clean_invoice_lines
SELECT 0 AS version, max(invoice_date) OVER () AS as_of, * FROM clean_invoice_lines
