-- with: lines_as_of = lines_at_split_and_end
-- with: historical_values
-- with: model_values
SELECT
    customer_id, simple_clv_npv, orders_per_year, simple_segment, age_years,
    bgnbd_clv, prob_alive, predicted_purchases, predicted_avg_value,
    later.frequency, later.recency, later.t_days, later.monetary,
    if(
        simple_clv_npv >= median(simple_clv_npv) OVER (),
        if(bgnbd_clv >= median(bgnbd_clv) OVER (), 'Champions', 'At Risk'),
        if(bgnbd_clv >= median(bgnbd_clv) OVER (), 'Rising Stars', 'Dormant')
    ) AS strategic_segment
FROM historical_values AS earlier JOIN model_values AS later USING (customer_id)
WHERE earlier.version = 'split' AND later.version = 'end'
