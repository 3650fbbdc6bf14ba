WITH records AS (
    SELECT
        *,
        '^' || array_to_string(repeat(['("(?:[^"]|"")*"|[^",\r\n]*)'], 8), ',') || '$' AS shape
    FROM invoice_export
    WHERE raw_text NOT IN (
        '',
        'invoice_no,stock_code,description,quantity,invoice_date,unit_price,customer_id,country'
    )
),
fields AS (
    SELECT
        *,
        [
            nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(raw_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS field
    FROM records
),
vetted AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(field[5], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d')
                THEN try_strptime(field[5], '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(field[5], '\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):\d\d')
                THEN try_strptime(field[5], '%m/%d/%Y %H:%M')
        END AS keyed_at,
        CASE
            WHEN NOT regexp_matches(raw_text, shape) THEN 'bad_shape'
            WHEN NOT regexp_full_match(field[4], '-?\d+(\.\d+)?')
                OR NOT regexp_full_match(field[6], '-?\d+(\.\d+)?') THEN 'bad_number'
            WHEN field[5] IS NOT NULL AND coalesce(year(keyed_at), 0) < 1 THEN 'bad_date'
            ELSE 'ok'
        END AS status,
        if(status = 'ok', field, NULL) AS accepted
    FROM fields
)
SELECT
    record_id, file_name, status,
    accepted[1] AS invoice_no,
    accepted[2] AS stock_code,
    accepted[3] AS description,
    accepted[4]::DOUBLE AS quantity,
    if(status = 'ok', keyed_at, NULL) AS invoice_date,
    accepted[6]::DOUBLE AS unit_price,
    accepted[7] AS customer_id,
    accepted[8] AS country
FROM vetted
