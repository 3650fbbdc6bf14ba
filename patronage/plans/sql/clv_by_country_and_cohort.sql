-- with: segmented_customers
-- with: home_countries
SELECT
    ['both', 'country', 'cohort', 'total'][grouping(home_country, cohort_month) + 1] AS group_level,
    home_country, cohort_month,
    count(*) AS customers,
    count(*) FILTER (strategic_segment = 'At Risk') AS at_risk,
    avg(simple_clv_npv) AS avg_simple_clv,
    avg(bgnbd_clv) AS avg_clv,
    median(bgnbd_clv) AS median_clv,
    sum(bgnbd_clv) AS total_clv
FROM (SELECT *, date_trunc('month', first_purchase)::DATE AS cohort_month FROM segmented_customers)
JOIN home_countries USING (customer_id)
GROUP BY CUBE (home_country, cohort_month)
HAVING customers > 0
