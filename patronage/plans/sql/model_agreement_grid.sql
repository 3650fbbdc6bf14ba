-- with: segment_matrix
SELECT
    if(simple_clv_npv < agreement_limit, floor(20 * simple_clv_npv / agreement_limit) + 1, 21)::INT
        AS simple_bin,
    if(bgnbd_clv < agreement_limit, floor(20 * bgnbd_clv / agreement_limit) + 1, 21)::INT
        AS model_bin,
    strategic_segment,
    count(*) AS customers,
    count(*) FILTER (bgnbd_clv > simple_clv_npv) AS model_higher
FROM segment_matrix
GROUP BY ALL
