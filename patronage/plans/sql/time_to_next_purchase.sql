-- with: invoiced_lines
-- with: period_bounds
WITH purchases AS (
    SELECT customer_id, min(invoice_date) AS time FROM invoiced_lines GROUP BY customer_id, invoice_no
),
waits AS (
    SELECT
        least(row_number() OVER own - 1, 7)::INT AS frequency_group,
        lead(time) OVER own IS NOT NULL AS is_finished,
        date_sub('day', time, coalesce(lead(time) OVER own, (SELECT end_at FROM period_bounds)))
            AS days
    FROM purchases
    WINDOW own AS (PARTITION BY customer_id ORDER BY time)
),
counts AS (
    SELECT
        frequency_group, day_no,
        count(*) AS waiting,
        count_if(is_finished AND days = day_no)::BIGINT AS returned
    FROM (SELECT frequency_group, unnest(range(max(days) + 1))::INT AS day_no
          FROM waits GROUP BY frequency_group)
    JOIN waits USING (frequency_group)
    WHERE days >= day_no
    GROUP BY frequency_group, day_no
)
SELECT
    *,
    1 - product(1 - returned / waiting) OVER (PARTITION BY frequency_group ORDER BY day_no)
        AS return_chance,
    if(count(*) OVER ahead = 90, 1 - product(1 - returned / waiting) OVER ahead, NULL)
        AS next_90_chance
FROM counts
WINDOW ahead AS (
    PARTITION BY frequency_group ORDER BY day_no ROWS BETWEEN 1 FOLLOWING AND 90 FOLLOWING
)
