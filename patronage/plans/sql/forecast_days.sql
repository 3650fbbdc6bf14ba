-- The horizons at which purchases are forecast: the ends of 36 months.
SELECT range AS days FROM range(0, 1081, 30)
