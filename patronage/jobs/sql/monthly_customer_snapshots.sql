-- with: lines_as_of = lines_at_month_starts
-- with: historical_values
SELECT
    version AS snapshot_date,
    customer_id, n_orders, frequency, recency, t_days, monetary, simple_clv_npv
FROM historical_values
