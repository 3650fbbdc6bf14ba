-- with: checked_requests
SELECT
    rule_name,
    count(request_id) AS requests,
    count(request_id) / (SELECT nullif(count(*), 0) FROM checked_requests) AS request_share
FROM unnest([
    'missing_value', 'bad_frequency', 'bad_age', 'recency_out_of_range', 'recency_without_repeat',
    'bad_monetary', 'valid'
]) AS rules(rule_name)
LEFT JOIN (
    SELECT request_id, unnest(if(len(broken_rules) = 0, ['valid'], broken_rules)) AS rule_name
    FROM checked_requests
) USING (rule_name)
GROUP BY rule_name
