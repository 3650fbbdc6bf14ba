-- The forecasts that the accepted requests need: their own horizon, and 36 month ends.
-- with: vetted_requests
SELECT * EXCLUDE (days), unnest(list_append(range(0, 1081, 30), days)) AS days
FROM vetted_requests
WHERE status = 'ok'
