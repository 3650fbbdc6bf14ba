-- The month ends of the standard horizon, and the ends of the weeks that the feed reaches into.
-- with: period_bounds
SELECT range AS days FROM range(0, 1081, 30)
UNION
SELECT unnest(range(0, max(date_sub('day', end_at, invoice_date)) + 8, 7))
FROM invoice_feed, period_bounds
