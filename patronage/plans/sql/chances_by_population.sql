-- Each customer's chance of being active, once for the base and once for their segment.
-- with: segmented_customers
SELECT 'All' AS population, 40 AS bin_count, prob_alive AS value FROM segmented_customers
UNION ALL
SELECT strategic_segment, 30, prob_alive FROM segmented_customers
