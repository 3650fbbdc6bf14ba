-- with: model_portfolio_stats
-- with: forecast_profile
-- with: validation_metrics
SELECT customers, avg_clv, total_clv AS portfolio_clv, avg_prob_alive, mae, correlation
FROM model_portfolio_stats
JOIN forecast_profile USING (customers)
JOIN validation_metrics USING (customers)
