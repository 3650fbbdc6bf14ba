-- with: historical_values
WITH baskets AS (
    SELECT
        customer_id,
        sum(order_revenue) AS revenue,
        sum(if(isfinite(unit_cost), quantity * unit_cost, 0.6e0 * order_revenue)) AS goods_cost,
        count(*) FILTER (unit_cost IS NULL OR isnan(unit_cost)) AS uncosted_lines
    FROM lines_as_of
    LEFT JOIN stock_catalog USING (stock_code)
    WHERE invoice_no IS NOT NULL AND invoice_date <= as_of
    GROUP BY ALL
)
SELECT
    customer_id, simple_clv_npv, revenue, goods_cost, uncosted_lines,
    if(abs(1 - goods_cost / revenue) <= 1e-9, 0, 1 - goods_cost / revenue) AS margin,
    simple_clv_npv * margin / 0.4e0 AS margin_clv_npv
FROM historical_values
JOIN baskets USING (customer_id)
