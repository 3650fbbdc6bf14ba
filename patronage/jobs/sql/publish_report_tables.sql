-- with: segment_distribution
-- with: campaign_list
-- with: model_comparison
-- with: segment_matrix
-- with: purchase_count_histogram
-- with: top_customers
-- with: dashboard_kpis
-- with: prob_alive_histograms
-- with: values_below_tail
SELECT report_name, row_count, customers_sum::BIGINT AS customers_sum
FROM (
    SELECT 'segment_scorecard', count(*), sum(customers) FROM segment_scorecard
    UNION ALL SELECT 'campaign_list', count(*), NULL FROM campaign_list
    UNION ALL SELECT 'model_comparison', count(*), sum(customers) FROM model_comparison
    UNION ALL SELECT 'segment_distribution', count(*), sum(customers) FROM segment_distribution
    UNION ALL SELECT 'segment_matrix', count(*), NULL FROM segment_matrix
    UNION ALL SELECT 'clv_histogram', 90 * sign(count(*)), sum(1) FROM values_below_tail
    UNION ALL SELECT 'prob_alive_histograms', count(*), sum(customers) FROM prob_alive_histograms
    UNION ALL SELECT 'holdout_predictions', count(*), NULL FROM holdout_predictions
    UNION ALL SELECT 'purchase_count_histogram', count(*), NULL FROM purchase_count_histogram
    UNION ALL SELECT 'top_customers', count(*), NULL FROM top_customers
    UNION ALL SELECT 'dashboard_kpis', count(*), sum(customers) FROM dashboard_kpis
) AS sizes(report_name, row_count, customers_sum)
