WITH paused AS (
    SELECT *, started_at - lag(started_at) OVER (PARTITION BY source_system ORDER BY started_at) AS pause
    FROM calls WHERE endpoint = '/predict'
),
numbered AS (
    SELECT *,
           count(*) FILTER (pause > INTERVAL 15 MINUTE) OVER (PARTITION BY source_system ORDER BY started_at) AS burst_no
    FROM paused
)
SELECT source_system, min(started_at) AS burst_start, max(started_at) AS burst_end, count(*) AS n_calls,
       count(*) FILTER (http_status IN (429, 503)) AS n_refused,
       list_max(map_values(histogram(date_trunc('minute', started_at))))::BIGINT AS peak_per_minute
FROM numbered
GROUP BY source_system, burst_no
