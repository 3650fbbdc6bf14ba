-- The month ends of the longest scenario, and at least those of the standard horizon.
SELECT unnest(range(0, 360 * greatest(max(horizon_years), 3) + 1, 30)) AS days
FROM valuation_scenarios
