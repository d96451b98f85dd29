SELECT source_system, field_name, error_type, count(*) AS n_requests, count(*) FILTER (n_errors = 1) AS n_sole_fault,
       min(received_at) AS first_seen_at, max(received_at) AS last_seen_at, max(intake_id) AS example_intake_id
FROM (SELECT *, count(*) OVER (PARTITION BY intake_id) AS n_errors FROM request_errors)
JOIN raw_requests USING (intake_id)
GROUP BY ALL
