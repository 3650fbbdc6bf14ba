-- The forecasts that reach from the split to the end of each month of a customer's own life.
-- with: summaries
SELECT DISTINCT
    0.8e0 AS r, 60e0 AS alpha, 0.6e0 AS a, 2.5e0 AS b, frequency, t_days,
    greatest(range - t_days, 0) AS days
FROM summaries, range(0, 1081, 30)
