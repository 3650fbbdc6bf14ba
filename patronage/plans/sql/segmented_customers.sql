-- Both values of each customer, their version's medians, and the strategic segment.
-- with: historical_values
-- with: model_values
WITH valued AS (
    SELECT
        model_values.*, age_years, orders_per_year, simple_clv_npv, simple_segment,
        median(simple_clv_npv) OVER (PARTITION BY version) AS simple_median,
        median(bgnbd_clv) OVER (PARTITION BY version) AS model_median
    FROM model_values
    JOIN historical_values USING (version, customer_id)
)
SELECT
    *,
    CASE
        WHEN simple_clv_npv >= simple_median AND bgnbd_clv >= model_median THEN 'Champions'
        WHEN simple_clv_npv >= simple_median THEN 'At Risk'
        WHEN bgnbd_clv >= model_median THEN 'Rising Stars'
        ELSE 'Dormant'
    END AS strategic_segment
FROM valued
