-- with: historical_values
WITH copies AS (
    SELECT *, count(*) AS copies
    FROM lines_as_of
    WHERE invoice_no IS NOT NULL AND invoice_date <= as_of
    GROUP BY ALL
),
sold AS (
    SELECT
        customer_id,
        sum(order_revenue * copies) AS revenue,
        sum(order_revenue * (copies - 1)) AS repeated_revenue
    FROM copies
    GROUP BY ALL
),
cancelled AS (
    SELECT customer_id, sum(abs(quantity) * unit_price) AS amount
    FROM invoice_lines
    WHERE starts_with(invoice_no, 'C') AND unit_price > 0 AND NOT isnan(quantity * unit_price)
      AND invoice_date <= (SELECT split_at FROM period_bounds)
    GROUP BY ALL
)
SELECT
    customer_id, simple_clv_npv, revenue, repeated_revenue,
    coalesce(amount, 0) AS cancelled_amount,
    simple_clv_npv * repeated_revenue / revenue AS repeated_npv,
    simple_clv_npv * least(1, cancelled_amount / revenue) AS cancelled_npv
FROM historical_values
JOIN sold USING (customer_id)
LEFT JOIN cancelled USING (customer_id)
