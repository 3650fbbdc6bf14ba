-- Two versions of the history's lines, as of the 'split' and as of the 'end'.
-- with: period_bounds
SELECT unnest(['split', 'end']) AS version, unnest([split_at, end_at]) AS as_of, lines.*
FROM clean_invoice_lines AS lines, period_bounds
