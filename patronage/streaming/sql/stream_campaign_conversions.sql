-- with: clean_feed_lines
SELECT
    contact_id, customer_id, sent_at,
    min(invoice_date) AS first_purchase_at,
    sum(order_revenue) AS revenue
FROM (SELECT DISTINCT * FROM campaign_contacts)
JOIN clean_feed_lines USING (customer_id)
WHERE invoice_no IS NOT NULL AND invoice_date BETWEEN sent_at AND sent_at + INTERVAL 14 DAY
GROUP BY ALL
