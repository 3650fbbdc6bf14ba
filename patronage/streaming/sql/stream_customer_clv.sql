-- with: summaries = feed_buyer_summaries
-- with: model_values
SELECT
    customer_id, first_purchase, last_purchase, frequency, recency, monetary,
    predicted_purchases, bgnbd_clv
FROM model_values
