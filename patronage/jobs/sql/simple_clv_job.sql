-- with: historical_values
SELECT * EXCLUDE (version, as_of, simple_segment), simple_segment AS clv_segment
FROM historical_values
