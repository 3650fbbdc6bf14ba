-- with: segmented_customers
SELECT
    customer_id,
    row_number() OVER (ORDER BY bgnbd_clv DESC, customer_id)::INT AS clv_rank,
    bgnbd_clv, strategic_segment,
    'Customer ' || customer_id AS long_label,
    if(clv_rank <= 10, 'C-' || right(customer_id, 4), NULL) AS short_label
FROM segmented_customers
QUALIFY clv_rank <= 20
