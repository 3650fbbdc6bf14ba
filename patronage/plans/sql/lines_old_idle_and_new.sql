-- The lines before and after the feed, and a version 'idle' of the old lines at the new time.
-- with: history_and_feed
-- with: lines_before_and_after_feed
SELECT * FROM lines_before_and_after_feed
UNION ALL
SELECT 'idle', (SELECT max(invoice_date) FROM history_and_feed), *
FROM history_and_feed
WHERE batch_no IS NULL
