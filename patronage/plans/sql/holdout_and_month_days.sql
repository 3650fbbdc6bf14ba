-- The month ends of the standard horizon, and every day of the holdout.
-- with: period_bounds
SELECT range AS days FROM range(0, 1081, 30)
UNION
SELECT unnest(range(holdout_days + 1)) FROM period_bounds
