-- with: segmented_customers
-- with: holdout_outcomes
WITH valuations AS (
    SELECT 'simple' AS valuation, customer_id, simple_clv_npv AS value FROM segmented_customers
    UNION ALL
    SELECT 'model', customer_id, bgnbd_clv FROM segmented_customers
),
ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY valuation ORDER BY value DESC, customer_id) - 1 AS place,
        count(*) OVER (PARTITION BY valuation) AS n,
        (SELECT nullif(sum(holdout_revenue), 0) FROM holdout_outcomes) AS whole
    FROM valuations
    JOIN holdout_outcomes USING (customer_id)
)
SELECT
    valuation,
    (10 * place // n + 1)::INT AS decile,
    count(*) AS customers,
    avg(value) AS avg_clv,
    sum(holdout_revenue) AS holdout_revenue,
    avg(holdout_revenue) / (whole / n) AS lift,
    sum(sum(holdout_revenue)) OVER (PARTITION BY valuation ORDER BY decile) / whole
        AS cumulative_share
FROM ranked
GROUP BY valuation, decile, n, whole
