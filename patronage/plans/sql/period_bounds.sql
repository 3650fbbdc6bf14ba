-- One row: where training starts and ends, and where the holdout ends.
-- with: clean_invoice_lines
SELECT
    min(invoice_date) AS start_at,
    max(invoice_date) AS end_at,
    start_at + to_days((date_sub('day', start_at, end_at) * 3 // 4)::INT) AS split_at,
    date_sub('day', split_at, end_at) AS holdout_days
FROM clean_invoice_lines
