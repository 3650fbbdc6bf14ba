-- The export's clean lines as of the latest of them.
-- with: ingest_invoice_export
SELECT 0 AS version, max(invoice_date) OVER () AS as_of, *, quantity * unit_price AS order_revenue
FROM ingest_invoice_export
WHERE customer_id IS NOT NULL
  AND NOT coalesce(starts_with(invoice_no, 'C'), false)
  AND quantity > 0 AND unit_price > 0
