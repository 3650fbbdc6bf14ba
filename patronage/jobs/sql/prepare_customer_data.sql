-- with: customer_summary
-- with: holdout_outcomes
SELECT * EXCLUDE (holdout_revenue) FROM customer_summary JOIN holdout_outcomes USING (customer_id)
