-- with: summaries
WITH counts AS (
    SELECT
        customer_id, k,
        exp(lgamma(0.8e0 + k) - lgamma(0.8e0) - lgamma(k + 1))
            * pow(60 / (60 + t_days), 0.8e0) * pow(t_days / (60 + t_days), k) AS exactly,
        exp(lgamma(2.5e0 + k) - lgamma(3.1e0 + k) + lgamma(3.1e0) - lgamma(2.5e0)) AS stays
    FROM (SELECT *, unnest(range(7)) AS k FROM summaries)
),
chances AS (
    SELECT
        k,
        stays * exactly + if(k = 0, 0, stays * 0.6e0 / (1.5e0 + k))
            * (1 + exactly - sum(exactly) OVER (PARTITION BY customer_id ORDER BY k)) AS chance
    FROM counts
)
SELECT
    range::INT AS frequency_group,
    (SELECT count(*) FROM summaries WHERE least(frequency, 7) = range) AS observed_customers,
    if(
        range < 7,
        (SELECT coalesce(sum(chance), 0) FROM chances WHERE k = range),
        (SELECT count(*) FROM summaries) - (SELECT coalesce(sum(chance), 0) FROM chances)
    ) AS expected_customers
FROM range(8)
