-- The histogram of each population in binned_values, which the user of this statement supplies.
WITH ranges AS (
    SELECT
        population, bin_count,
        min(value) - if(min(value) = max(value), 0.5e0, 0) AS low,
        max(value) + if(min(value) = max(value), 0.5e0, 0) AS high
    FROM binned_values
    GROUP BY ALL
),
bins AS (
    SELECT
        population, bin_count, bin_no,
        low + (bin_no - 1) * ((high - low) / bin_count) AS bin_low,
        if(bin_no = bin_count, high, low + bin_no * ((high - low) / bin_count)) AS bin_high
    FROM (SELECT *, unnest(range(1, bin_count + 1))::INT AS bin_no FROM ranges)
)
SELECT
    bins.*,
    count(*) FILTER (value >= bin_low AND (value < bin_high OR bin_no = bin_count)) AS customers
FROM bins
JOIN binned_values USING (population, bin_count)
GROUP BY ALL
