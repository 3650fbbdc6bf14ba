-- with: segmented_customers
WITH usual AS (
    SELECT customer_id, stock_code AS usual_stock_code
    FROM lines_as_of
    WHERE stock_code IS NOT NULL AND invoice_date <= as_of
    GROUP BY customer_id, stock_code
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, stock_code) = 1
)
SELECT
    customer_id,
    row_number() OVER (ORDER BY clv_if_alive * (1 - prob_alive) DESC, customer_id) AS priority_rank,
    prob_alive,
    date_sub('day', last_purchase, as_of) AS days_silent,
    clv_if_alive * (1 - prob_alive) AS recoverable_clv,
    usual_stock_code
FROM segmented_customers
LEFT JOIN usual USING (customer_id)
WHERE strategic_segment = 'At Risk'
