-- For each rank of suggestion, how many were bought in the holdout and how many usually would be.
-- with: rising_star_candidates
-- with: invoiced_lines
-- with: period_bounds
WITH suggested AS (
    SELECT
        customer_id,
        candidate AS stock_code,
        row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 10) DESC, candidate) AS n
    FROM rising_star_candidates
    QUALIFY n <= 5
), bought AS (
    SELECT
        customer_id,
        stock_code,
        bool_or(invoice_date <= split_at) AS owned,
        sum(order_revenue) FILTER (invoice_date > split_at) AS sold
    FROM invoiced_lines, period_bounds
    WHERE stock_code IS NOT NULL
    GROUP BY ALL
), came_back AS (
    SELECT customer_id, true AS is_back FROM bought WHERE owned
    INTERSECT
    SELECT customer_id, true FROM bought WHERE sold IS NOT NULL
), rates AS (
    SELECT
        stock_code,
        count_if(NOT owned) / nullif((SELECT count(*) FROM came_back) - count_if(owned), 0) AS rate
    FROM bought JOIN came_back USING (customer_id)
    GROUP BY stock_code
)
SELECT
    n::INT AS suggestion_rank,
    count(*) AS suggestions,
    count(is_back) AS testable,
    count(sold) AS taken,
    coalesce(sum(rate) FILTER (is_back), 0) AS usually_taken,
    coalesce(sum(sold), 0) AS revenue,
    taken / nullif(testable, 0) AS hit_rate,
    taken / nullif(usually_taken, 0) AS lift
FROM suggested
LEFT JOIN came_back USING (customer_id)
LEFT JOIN bought USING (customer_id, stock_code)
LEFT JOIN rates USING (stock_code)
GROUP BY n
