-- with: lines_as_of = lines_before_and_after_feed
-- with: alive_chances
SELECT
    customer_id, present.last_purchase, present.frequency,
    earlier.prob_alive AS prob_before,
    present.prob_alive AS prob_now
FROM alive_chances AS earlier
JOIN alive_chances AS present USING (customer_id)
WHERE earlier.version = 'old' AND present.version = 'new' AND prob_before > 0.5 AND prob_now <= 0.5
