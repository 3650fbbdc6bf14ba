-- with: period_bounds
SELECT
    'train' AS period_name,
    start_at AS period_start,
    split_at AS period_end,
    date_sub('day', start_at, split_at) AS period_days,
    (SELECT count(*) FROM clean_invoice_lines WHERE invoice_date <= split_at) AS line_count
FROM period_bounds
WHERE start_at IS NOT NULL
UNION ALL
SELECT
    'holdout', split_at, end_at, holdout_days,
    (SELECT count(*) FROM clean_invoice_lines WHERE invoice_date > split_at)
FROM period_bounds
WHERE start_at IS NOT NULL
