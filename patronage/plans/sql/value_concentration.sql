-- with: model_values
WITH ranked AS (
    SELECT bgnbd_clv, row_number() OVER (ORDER BY bgnbd_clv DESC) AS place FROM model_values
),
whole AS (
    SELECT
        count(*) AS n,
        nullif(sum(bgnbd_clv), 0) AS total,
        (SELECT fsum(abs(one.bgnbd_clv - other.bgnbd_clv)) FROM ranked AS one, ranked AS other)
            AS differences
    FROM ranked
)
SELECT
    top_percent::INT AS top_percent,
    count(*) AS customers,
    sum(bgnbd_clv) AS cumulative_clv,
    min(bgnbd_clv) AS entry_clv,
    cumulative_clv / total AS clv_share,
    differences / (2 * n * total) AS gini
FROM (SELECT *, unnest(range(1, 101)) AS top_percent FROM whole)
JOIN ranked ON place <= (top_percent * n + 99) // 100
GROUP BY top_percent, n, total, differences
