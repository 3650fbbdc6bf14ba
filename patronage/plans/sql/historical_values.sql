-- The summaries with the historical value and its quartile tier.
-- with: summaries
WITH valued AS (
    SELECT
        *,
        t_days / 365.25e0 AS age_years,
        n_orders / greatest(age_years, 0.1e0) AS orders_per_year,
        monetary * orders_per_year * 3 * 0.4e0 AS simple_clv,
        simple_clv * ((1 - pow(1.1e0, -3)) / 0.1e0) / 3 AS simple_clv_npv
    FROM summaries
)
SELECT
    valued.*,
    CASE
        WHEN simple_clv_npv <= edges[1] THEN 'Low Value'
        WHEN simple_clv_npv <= edges[2] THEN 'Mid Value'
        WHEN simple_clv_npv <= edges[3] THEN 'High Value'
        ELSE 'Top Value'
    END AS simple_segment
FROM valued
JOIN (
    SELECT version, quantile_cont(simple_clv_npv, [0.25, 0.5, 0.75]) AS edges
    FROM valued
    GROUP BY version
) USING (version)
