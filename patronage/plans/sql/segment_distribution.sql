-- with: segment_scorecard
SELECT
    strategic_segment,
    row_number() OVER (ORDER BY customers DESC, strategic_segment)::INT AS size_rank,
    customers,
    share_of_base AS customer_share,
    total_clv,
    share_of_portfolio AS clv_share
FROM segment_scorecard
WHERE customers > 0
