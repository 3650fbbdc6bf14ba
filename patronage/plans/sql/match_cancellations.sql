-- with: invoiced_lines
WITH cancellations AS (
    SELECT invoice_no, customer_id, stock_code, invoice_date, count(*) AS line_count
    FROM invoice_lines
    WHERE starts_with(invoice_no, 'C')
      AND customer_id IS NOT NULL AND stock_code IS NOT NULL AND invoice_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    cancelled.*,
    bought.invoice_no AS matched_invoice_no,
    bought.invoice_date AS matched_date,
    date_sub('day', bought.invoice_date, cancelled.invoice_date) AS days_to_cancel
FROM cancellations AS cancelled
LEFT JOIN invoiced_lines AS bought
    ON bought.customer_id = cancelled.customer_id
    AND bought.stock_code = cancelled.stock_code
    AND bought.invoice_date <= cancelled.invoice_date
QUALIFY row_number() OVER (
    PARTITION BY cancelled ORDER BY bought.invoice_date DESC, bought.invoice_no DESC
) = 1
