-- with: segmented_customers
-- with: holdout_contacts
SELECT
    customer_id,
    count(contact_id) AS attempts,
    latest_purchase,
    count(contact_id) FILTER (sent_at > latest_purchase) AS unanswered,
    unanswered >= 2 AS suppress
FROM segmented_customers
JOIN (
    SELECT customer_id, max(invoice_date) AS latest_purchase FROM clean_invoice_lines GROUP BY ALL
) USING (customer_id)
LEFT JOIN holdout_contacts USING (customer_id)
WHERE strategic_segment = 'Dormant'
GROUP BY customer_id, latest_purchase
