-- with: holdout_predictions
SELECT
    count(*) AS customers,
    avg(abs(actual_future_purchases - predicted_purchases)) AS mae,
    sqrt(avg(pow(actual_future_purchases - predicted_purchases, 2))) AS rmse,
    nullif(corr(actual_future_purchases, predicted_purchases), 'NaN') AS correlation,
    avg(actual_future_purchases) AS actual_mean,
    avg(predicted_purchases) AS pred_mean
FROM holdout_predictions
