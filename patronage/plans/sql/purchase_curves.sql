-- An active customer's expected purchases, from Euler's form of the hypergeometric series.
-- Where the formula is 0/0, its limit is interpolated from two values of a on either side.
-- with: forecast_points
WITH nudged AS (
    SELECT
        *,
        a + unnest(if(is_limit, [-2, -1, 1, 2], [0])) / 1000 AS near_a,
        unnest(if(is_limit, [-1, 4, 4, -1], [6])) / 6 AS weight,
        days / (alpha + t_days + days) AS z
    FROM (SELECT *, a = 1 OR a + b + frequency = 1 AS is_limit FROM forecast_points)
),
series AS (
    SELECT
        *,
        list_reduce(
            range(ceil(40 / (1 - z))::BIGINT, -1, -1)::DOUBLE[],
            lambda rest, k: 1 + rest * z * (near_a + b - 1 - r + k) * (near_a - 1 + k)
                / ((near_a + b + frequency - 1 + k) * (k + 1)),
            1e0
        ) AS total
    FROM nudged
)
SELECT
    r, alpha, a, b, frequency, t_days, days,
    sum(
        weight * (near_a + b + frequency - 1) / (near_a - 1) * (1 - pow(1 - z, near_a - 1) * total)
    ) AS purchases
FROM series
GROUP BY ALL
