-- The lines that count as purchases, with their revenue.
SELECT *, quantity * unit_price AS order_revenue
FROM invoice_lines
WHERE customer_id IS NOT NULL
  AND NOT coalesce(starts_with(invoice_no, 'C'), false)
  AND quantity > 0 AND isfinite(quantity)
  AND unit_price > 0 AND isfinite(unit_price)
