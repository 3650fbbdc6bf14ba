-- The lines behind each version of the summary, and the time as of which that version stands.
-- with: period_bounds
SELECT 0 AS version, (SELECT split_at FROM period_bounds) AS as_of, * FROM clean_invoice_lines
