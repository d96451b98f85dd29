SELECT time_bucket(INTERVAL 15 MINUTE, received_at) - to_minutes(15 * quarters_back) AS window_start, source_system,
       count(*) AS n_requests, count(*) FILTER (NOT is_valid) AS n_rejected, n_rejected / n_requests AS rejection_rate,
       min(intake_id) FILTER (NOT is_valid) AS example_intake_id
FROM requests, range(4) AS quarters (quarters_back)
GROUP BY window_start, source_system
HAVING n_rejected > 0
