WITH served_pairs AS (SELECT * FROM call_event_pairs WHERE http_status = 200)
SELECT log_date, revision, count(*) FILTER (is_call) AS n_calls, count(*) FILTER (is_call AND is_alone) AS n_unaudited,
       count(*) FILTER (NOT is_call) AS n_events, count(*) FILTER (NOT is_call AND is_alone) AS n_orphans
FROM (
    SELECT started_at::DATE AS log_date, revision, true AS is_call,
           call_id NOT IN (SELECT call_id FROM served_pairs) AS is_alone
    FROM calls WHERE endpoint = '/predict' AND http_status = 200
    UNION ALL
    SELECT logged_at::DATE, revision, false, event_id NOT IN (SELECT event_id FROM served_pairs) FROM prediction_events
)
GROUP BY ALL
