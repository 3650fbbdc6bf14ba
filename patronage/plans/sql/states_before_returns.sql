-- For each time that a customer came back, the summary of their strictly earlier lines.
-- with: invoiced_lines
WITH visits AS (SELECT DISTINCT customer_id, invoice_no, invoice_date FROM invoiced_lines)
SELECT
    customer_id, present.invoice_date,
    count(DISTINCT earlier.invoice_no) - 1 AS frequency,
    date_sub('day', min(earlier.invoice_date), max(earlier.invoice_date)) AS recency,
    date_sub('day', min(earlier.invoice_date), present.invoice_date) AS t_days,
    date_sub('day', max(earlier.invoice_date), present.invoice_date) AS gap_days
FROM visits AS present
JOIN visits AS earlier USING (customer_id)
WHERE earlier.invoice_date < present.invoice_date
GROUP BY customer_id, present.invoice_date
