-- The score of every article that is new to a Rising Star, of which the best are suggested.
-- with: segmented_customers
WITH items AS (
    SELECT DISTINCT customer_id, invoice_no, stock_code
    FROM lines_as_of
    WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL AND invoice_date <= as_of
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY stock_code) AS baskets FROM items
), affinities AS (
    SELECT
        a.stock_code, b.stock_code AS candidate, count(*) / sqrt(a.baskets * b.baskets) AS affinity
    FROM counted AS a JOIN counted AS b USING (customer_id, invoice_no)
    GROUP BY a.stock_code, b.stock_code, a.baskets, b.baskets
), owned AS (
    SELECT DISTINCT customer_id, stock_code
    FROM items JOIN segmented_customers USING (customer_id)
    WHERE strategic_segment = 'Rising Stars'
)
SELECT customer_id, candidate, sum(affinity) AS score
FROM owned JOIN affinities USING (stock_code)
GROUP BY customer_id, candidate
HAVING NOT bool_or(stock_code = candidate)
