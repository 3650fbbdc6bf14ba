-- with: forecast_days = holdout_and_month_days
-- with: purchase_curves
-- with: alive_chances
WITH holdout_purchases AS (
    SELECT min(invoice_date) - as_of AS delay
    FROM lines_as_of
    SEMI JOIN summaries USING (customer_id)
    WHERE invoice_no IS NOT NULL AND invoice_date > as_of
    GROUP BY customer_id, invoice_no, as_of
),
tracked AS (
    SELECT
        days::INT AS day_no,
        (SELECT count(*) FROM holdout_purchases WHERE delay <= to_days(days::INT))
            AS actual_cumulative,
        sum(prob_alive * purchases) AS expected_cumulative
    FROM alive_chances
    JOIN purchase_curves USING (frequency, t_days)
    WHERE days BETWEEN 1 AND (SELECT holdout_days FROM period_bounds)
    GROUP BY days
)
SELECT *, actual_cumulative / nullif(expected_cumulative, 0) AS actual_to_expected FROM tracked
