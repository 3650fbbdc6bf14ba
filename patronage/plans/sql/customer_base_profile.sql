-- with: summaries
SELECT
    count(*) AS customers,
    count(*) FILTER (frequency = 0) AS one_time_buyers,
    one_time_buyers / nullif(customers, 0) AS one_time_share,
    count(*) FILTER (frequency > 0) AS repeat_buyers,
    repeat_buyers / nullif(customers, 0) AS repeat_share,
    avg(frequency) AS avg_frequency,
    avg(monetary) AS avg_monetary,
    avg(t_days) AS avg_t_days
FROM summaries
