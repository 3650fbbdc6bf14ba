-- The arguments of every forecast that is needed, under the standard purchase model.
-- with: summaries
-- with: forecast_days
SELECT DISTINCT 0.8e0 AS r, 60e0 AS alpha, 0.6e0 AS a, 2.5e0 AS b, frequency, t_days, days
FROM summaries, forecast_days
