-- Every customer under every valid stored purchase model, with the holdout as their horizon.
-- with: holdout_outcomes
SELECT
    model_id, r, alpha, a, b, frequency, recency, t_days, actual_future_purchases,
    (SELECT holdout_days FROM period_bounds) AS days
FROM stored_models, summaries
JOIN holdout_outcomes USING (customer_id)
WHERE least(r, alpha, a, b) > 0 AND NOT isnan(r + alpha + a + b)
