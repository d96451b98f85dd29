WITH checks AS (
    SELECT *, count(*) FILTER (http_status = 200) OVER in_time AS n_passed, lead(started_at) OVER in_time AS next_at
    FROM calls WHERE endpoint = '/health' AND revision IS NOT NULL
    WINDOW in_time AS (PARTITION BY revision ORDER BY started_at, call_id)
)
SELECT revision, row_number() OVER (PARTITION BY revision ORDER BY n_passed) AS outage_no, count(*) AS n_failed,
       min(started_at) AS first_failed_at, max(started_at) AS last_failed_at,
       last(next_at ORDER BY started_at, call_id) AS recovered_at, n_passed = 0 AS failed_smoke_check
FROM checks
WHERE http_status <> 200
GROUP BY revision, n_passed
