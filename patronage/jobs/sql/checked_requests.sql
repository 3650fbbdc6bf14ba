-- Each scoring request once, with the rules that it breaks.
SELECT DISTINCT
    *,
    if(
        coalesce(isnan(frequency + recency + t_days + monetary), true),
        ['missing_value'],
        list_distinct([
            if(frequency < 0 OR frequency <> floor(frequency), 'bad_frequency', NULL),
            if(t_days <= 0, 'bad_age', NULL),
            if(recency < 0 OR recency > t_days, 'recency_out_of_range', NULL),
            if(frequency = 0 AND recency <> 0, 'recency_without_repeat', NULL),
            if(monetary <= 0, 'bad_monetary', NULL)
        ])
    ) AS broken_rules
FROM scoring_requests
