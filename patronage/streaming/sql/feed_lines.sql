-- Each line of the feed once, with its revenue and whether it is clean.
SELECT DISTINCT
    *,
    quantity * unit_price AS order_revenue,
    customer_id IS NOT NULL
        AND NOT coalesce(starts_with(invoice_no, 'C'), false)
        AND quantity > 0 AND isfinite(quantity)
        AND unit_price > 0 AND isfinite(unit_price) AS is_clean
FROM invoice_feed
