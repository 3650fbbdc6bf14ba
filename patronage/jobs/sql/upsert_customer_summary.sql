-- with: summaries_before_and_after_feed
SELECT * EXCLUDE (version, as_of)
FROM summaries_before_and_after_feed
JOIN (
    SELECT customer_id, max(batch_no) AS last_batch_no
    FROM history_and_feed
    WHERE invoice_no IS NOT NULL AND invoice_date IS NOT NULL
    GROUP BY ALL
) USING (customer_id)
WHERE version = 'new'
