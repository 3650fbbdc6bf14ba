-- One version of the lines for each start of a month within their span.
-- with: period_bounds
WITH month_starts AS (
    SELECT unnest(generate_series(
        date_trunc('month', start_at)::TIMESTAMP + INTERVAL 1 MONTH, end_at, INTERVAL 1 MONTH
    )) AS as_of
    FROM period_bounds
)
SELECT as_of::DATE AS version, *
FROM month_starts
JOIN clean_invoice_lines ON invoice_date <= as_of
