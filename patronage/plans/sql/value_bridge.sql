-- with: value_movements
SELECT
    previous_segment,
    count(customer_id) AS customers,
    coalesce(sum(COLUMNS(* EXCLUDE (customer_id, previous_segment))), 0)
FROM unnest(['Champions', 'At Risk', 'Rising Stars', 'Dormant', 'New']) AS every(previous_segment)
LEFT JOIN value_movements USING (previous_segment)
GROUP BY previous_segment
