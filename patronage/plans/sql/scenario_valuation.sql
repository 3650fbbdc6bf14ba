-- with: forecast_days = scenario_days
-- with: segmented_customers
WITH scenarios AS (
    SELECT
        *,
        if(
            discount_rate = 0,
            horizon_years,
            (1 - pow(1 + discount_rate, -horizon_years)) / discount_rate
        ) AS annuity
    FROM valuation_scenarios
    WHERE margin > 0 AND discount_rate >= 0 AND horizon_years >= 1
      AND NOT isnan(margin + discount_rate)
),
months AS (
    SELECT
        frequency, t_days, days // 30 AS month_no,
        purchases - lag(purchases) OVER (PARTITION BY frequency, t_days ORDER BY days) AS in_month
    FROM purchase_curves
),
discounted AS (
    SELECT
        scenario_id, margin, annuity, frequency, t_days,
        sum(in_month / pow(1 + discount_rate / 12, month_no)) AS purchases
    FROM scenarios
    JOIN months ON month_no <= 12 * horizon_years
    GROUP BY ALL
),
revalued AS (
    SELECT
        scenario_id,
        monetary * orders_per_year * margin * annuity AS simple,
        margin * predicted_avg_value * prob_alive * purchases AS model,
        [simple_clv_npv >= simple_median, bgnbd_clv >= model_median] AS was_high
    FROM segmented_customers
    JOIN discounted USING (frequency, t_days)
),
compared AS (
    SELECT *, [simple >= median(simple) OVER own, model >= median(model) OVER own] AS is_high
    FROM revalued
    WINDOW own AS (PARTITION BY scenario_id)
)
SELECT
    scenario_id,
    sum(simple) AS simple_total,
    sum(model) AS model_total,
    median(model) AS model_median,
    count(*) FILTER (is_high <> was_high) AS moved_customers
FROM compared
GROUP BY scenario_id
