-- The summaries with the chance of being active, under the standard purchase model.
-- with: summaries
SELECT
    *,
    if(
        frequency = 0,
        1e0,
        1 / (1 + 0.6e0 / (frequency + 1.5e0)
            * pow((60 + t_days) / (60 + recency), frequency + 0.8e0))
    ) AS prob_alive
FROM summaries
