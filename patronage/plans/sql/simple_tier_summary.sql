-- with: historical_values
SELECT
    simple_segment AS clv_segment,
    list_position(['Low Value', 'Mid Value', 'High Value', 'Top Value'], simple_segment)
        AS tier_order,
    count(*) AS customers,
    avg(simple_clv_npv) AS avg_clv,
    sum(simple_clv_npv) AS total_clv,
    avg(monetary) AS avg_aov,
    avg(orders_per_year) AS avg_frequency,
    (SELECT sum(simple_clv_npv) FROM historical_values) AS portfolio_clv
FROM historical_values
GROUP BY simple_segment
