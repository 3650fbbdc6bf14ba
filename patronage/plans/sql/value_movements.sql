-- with: lines_as_of = lines_old_idle_and_new
-- with: segmented_customers
WITH states AS MATERIALIZED (
    SELECT
        version, customer_id, strategic_segment, bgnbd_clv,
        predicted_avg_value AS order_value,
        0.4e0 * prob_alive * discounted AS multiple
    FROM segmented_customers
    JOIN (
        SELECT frequency, t_days, sum(in_month / pow(1 + 0.1e0 / 12, month_no)) AS discounted
        FROM monthly_purchases
        GROUP BY ALL
    ) USING (frequency, t_days)
),
added AS (
    SELECT customer_id, sum(order_revenue) AS revenue
    FROM history_and_feed
    WHERE batch_no IS NOT NULL AND invoice_no IS NOT NULL AND invoice_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    customer_id,
    coalesce(opening.strategic_segment, 'New') AS previous_segment,
    coalesce(opening.bgnbd_clv, 0) AS opening_clv,
    coalesce((idle.multiple - opening.multiple) * opening.order_value, 0) AS ageing,
    coalesce((closing.multiple - idle.multiple) * opening.order_value, 0) AS buying,
    if(
        revenue IS NULL OR previous_segment = 'New',
        0,
        closing.multiple * (closing.order_value - opening.order_value)
    ) AS spending,
    if(previous_segment = 'New', closing.bgnbd_clv, 0) AS acquisition,
    closing.bgnbd_clv AS closing_clv,
    0.4e0 * coalesce(revenue, 0) AS realised_margin
FROM (SELECT * FROM states WHERE version = 'new') AS closing
LEFT JOIN (SELECT * FROM states WHERE version = 'old') AS opening USING (customer_id)
LEFT JOIN (SELECT * FROM states WHERE version = 'idle') AS idle USING (customer_id)
LEFT JOIN added USING (customer_id)
