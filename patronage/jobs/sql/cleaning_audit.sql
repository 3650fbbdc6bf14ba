WITH vetted AS (
    SELECT
        CASE
            WHEN customer_id IS NULL THEN 'anonymous'
            WHEN starts_with(invoice_no, 'C') THEN 'cancellation'
            WHEN quantity IS NULL OR isnan(quantity) OR quantity <= 0 THEN 'bad_quantity'
            WHEN unit_price IS NULL OR isnan(unit_price) OR unit_price <= 0 THEN 'bad_price'
            WHEN invoice_date IS NULL THEN 'undated'
            WHEN invoice_no IS NULL THEN 'unnumbered'
            ELSE 'usable'
        END AS outcome,
        if(isnan(quantity * unit_price), NULL, quantity * unit_price) AS value
    FROM invoice_lines
)
SELECT
    outcome,
    count(vetted.outcome) AS line_count,
    count(vetted.outcome) / (SELECT nullif(count(*), 0) FROM invoice_lines) AS line_share,
    coalesce(sum(value), 0) AS amount
FROM unnest([
    'anonymous', 'cancellation', 'bad_quantity', 'bad_price', 'undated', 'unnumbered', 'usable'
]) AS outcomes(outcome)
LEFT JOIN vetted USING (outcome)
GROUP BY outcome
