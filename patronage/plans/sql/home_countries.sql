-- The smallest country on the lines of each customer's first purchase.
-- with: summaries
SELECT summaries.customer_id, min(country) AS home_country
FROM summaries
JOIN clean_invoice_lines AS lines
    ON lines.customer_id = summaries.customer_id AND invoice_date = first_purchase
GROUP BY ALL
