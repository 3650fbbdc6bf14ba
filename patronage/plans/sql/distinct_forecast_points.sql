-- The distinct arguments of the forecasts in wanted_forecasts, which the user supplies.
SELECT DISTINCT r, alpha, a, b, frequency, t_days, days FROM wanted_forecasts
