-- Two versions of the lines, 'old' without the feed and 'new' with it, each as of its latest line.
-- with: history_and_feed
SELECT 'old' AS version, max(invoice_date) OVER () AS as_of, *
FROM history_and_feed
WHERE batch_no IS NULL
UNION ALL
SELECT 'new', max(invoice_date) OVER (), * FROM history_and_feed
