-- with: clean_invoice_lines
SELECT
    (SELECT count(*) FROM invoice_lines) AS raw_lines,
    count(*) AS clean_lines,
    count(DISTINCT customer_id) AS customers,
    min(invoice_date)::DATE AS first_date,
    max(invoice_date)::DATE AS last_date
FROM clean_invoice_lines
