-- The summaries with the scores of the standard models.
-- with: alive_chances
-- with: monthly_purchases
SELECT
    alive_chances.*,
    prob_alive * next_quarter AS predicted_purchases,
    6 * (500 + frequency * monetary) / (6 * frequency + 3) AS predicted_avg_value,
    0.4e0 * predicted_avg_value * discounted AS clv_if_alive,
    prob_alive * clv_if_alive AS bgnbd_clv
FROM alive_chances
JOIN (
    SELECT
        frequency, t_days,
        sum(in_month) FILTER (month_no <= 3) AS next_quarter,
        sum(in_month / pow(1 + 0.1e0 / 12, month_no)) AS discounted
    FROM monthly_purchases
    GROUP BY ALL
) USING (frequency, t_days)
