-- with: clean_invoice_lines = warehouse_lines
-- with: historical_values
SELECT
    customer_id, n_orders, recency, t_days, monetary, simple_clv_npv,
    simple_segment AS clv_segment
FROM historical_values
