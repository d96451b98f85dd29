SELECT source_system, field_name, count(*) AS n_requests,
       count(*) FILTER (intake_id NOT IN (SELECT intake_id FROM request_errors WHERE error_type <> 'extra_forbidden'))
           AS n_otherwise_valid,
       min(received_at) AS first_seen_at, max(received_at) AS last_seen_at
FROM request_errors JOIN raw_requests USING (intake_id)
WHERE error_type = 'extra_forbidden'
GROUP BY source_system, field_name
