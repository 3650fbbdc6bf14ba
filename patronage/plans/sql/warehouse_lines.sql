-- The clean invoice lines of a warehouse with separate order and line tables.
SELECT
    o_orderkey::VARCHAR AS invoice_no,
    o_custkey::VARCHAR AS customer_id,
    o_orderdate AS invoice_date,
    l_extendedprice / nullif(l_quantity, 0) AS unit_price,
    l_quantity * unit_price AS order_revenue
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
WHERE o_custkey IS NOT NULL
  AND l_returnflag IS DISTINCT FROM 'R'
  AND l_quantity > 0 AND isfinite(l_quantity)
  AND unit_price > 0 AND isfinite(unit_price)
