-- with: summaries
WITH steps AS (
    SELECT frequency, monetary, lag(monetary, 1, 0) OVER (ORDER BY monetary) AS previous
    FROM summaries
    WHERE frequency > 0
), ties AS (
    SELECT *, count_if(monetary - previous > 1e-13 * previous) OVER (ORDER BY monetary) AS tie
    FROM steps
), ranked AS (
    SELECT
        frequency, monetary,
        rank() OVER (ORDER BY frequency) + (count(*) OVER (PARTITION BY frequency) - 1) / 2
            AS frequency_rank,
        rank() OVER (ORDER BY tie) + (count(*) OVER (PARTITION BY tie) - 1) / 2 AS monetary_rank
    FROM ties
)
SELECT
    count(*) AS repeat_buyers,
    if(count(DISTINCT monetary_rank) > 1, nullif(corr(frequency, monetary), 'NaN'), NULL)
        AS pearson,
    nullif(corr(frequency_rank, monetary_rank), 'NaN') AS spearman
FROM ranked
