-- An active customer's expected purchases within each of 36 months.
-- with: purchase_curves
SELECT
    r, alpha, a, b, frequency, t_days,
    (days // 30)::INT AS month_no,
    purchases - lag(purchases) OVER (PARTITION BY r, alpha, a, b, frequency, t_days ORDER BY days)
        AS in_month
FROM purchase_curves
WHERE days % 30 = 0 AND days <= 1080
QUALIFY days > 0
