-- Each scoring request once, with its model's parameters and its status.
-- with: checked_requests
SELECT
    *,
    CASE
        WHEN coalesce(isnan(r + alpha + a + b + p + q + v), true)
            OR least(r, alpha, a, b, p, q, v) <= 0 THEN 'bad_model'
        WHEN len(broken_rules) > 0 THEN 'bad_input'
        WHEN horizon_days < 0 THEN 'bad_horizon'
        ELSE 'ok'
    END AS status,
    coalesce(horizon_days, 90) AS days
FROM checked_requests
LEFT JOIN stored_models USING (model_id)
