-- The summary of each customer who buys in the feed, as of their own last purchase.
-- with: history_and_feed
SELECT
    customer_id,
    min(invoice_date) AS first_purchase,
    max(invoice_date) AS last_purchase,
    count(DISTINCT invoice_no) - 1 AS frequency,
    date_sub('day', first_purchase, last_purchase) AS recency,
    recency AS t_days,
    sum(order_revenue) / count(DISTINCT (invoice_no, invoice_date)) AS monetary
FROM history_and_feed
WHERE invoice_no IS NOT NULL AND invoice_date IS NOT NULL
GROUP BY customer_id
HAVING count(batch_no) > 0
