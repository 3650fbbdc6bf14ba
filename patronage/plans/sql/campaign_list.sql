-- with: segmented_customers
SELECT customer_id, strategic_segment, bgnbd_clv, prob_alive, next_action, budget_priority, strategy
FROM segmented_customers
LEFT JOIN segment_playbook USING (strategic_segment)
