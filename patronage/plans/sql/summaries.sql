-- Each version of the customer summary.
-- with: lines_as_of
WITH order_totals AS (
    SELECT
        version, as_of, customer_id, invoice_no, invoice_date,
        sum(order_revenue) AS order_value
    FROM lines_as_of
    WHERE invoice_no IS NOT NULL AND invoice_date <= as_of
    GROUP BY ALL
)
SELECT
    version, as_of, customer_id,
    min(invoice_date) AS first_purchase,
    max(invoice_date) AS last_purchase,
    count(DISTINCT invoice_no) AS n_orders,
    avg(order_value) AS mean_order_value,
    n_orders - 1 AS frequency,
    date_sub('day', first_purchase, last_purchase) AS recency,
    date_sub('day', first_purchase, as_of) AS t_days,
    mean_order_value AS monetary
FROM order_totals
GROUP BY version, as_of, customer_id
HAVING t_days > 0
