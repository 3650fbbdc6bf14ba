-- The contacts sent during the holdout, each once.
-- with: period_bounds
SELECT DISTINCT campaign_contacts.*
FROM campaign_contacts
JOIN period_bounds ON sent_at > split_at AND sent_at <= end_at
