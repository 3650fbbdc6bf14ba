-- with: lines_as_of
SELECT
    if(invoice_date <= as_of, 'train', 'holdout') AS period_name,
    invoice_no, customer_id, invoice_date, order_revenue
FROM lines_as_of
WHERE invoice_date IS NOT NULL
