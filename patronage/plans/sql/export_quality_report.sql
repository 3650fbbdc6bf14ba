-- with: ingest_invoice_export
WITH records AS (
    SELECT
        *,
        customer_id IS NOT NULL AND NOT coalesce(starts_with(invoice_no, 'C'), false)
            AND quantity > 0 AND unit_price > 0 AS is_clean
    FROM invoice_export
    LEFT JOIN ingest_invoice_export USING (record_id, file_name)
)
SELECT
    file_name,
    count(*) AS records,
    count(*) FILTER (status IS NULL) AS skipped,
    count(*) FILTER (status = 'bad_shape') AS bad_shape,
    count(*) FILTER (status = 'bad_number') AS bad_number,
    count(*) FILTER (status = 'bad_date') AS bad_date,
    count(*) FILTER (status = 'ok') AS accepted,
    count(*) FILTER (is_clean) AS clean_lines,
    count(DISTINCT customer_id) FILTER (is_clean) AS customers,
    coalesce(sum(quantity * unit_price) FILTER (is_clean), 0) AS revenue
FROM records
GROUP BY file_name
