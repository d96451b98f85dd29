SELECT revision, started_at < up_since AS cold_start, count(*) AS n_pairs, avg(latency_ms) AS mean_handler_ms,
       avg(total_ms) AS mean_total_ms, quantile_cont(total_ms - latency_ms, 0.95) AS p95_overhead_ms
FROM (
    SELECT * FROM call_event_pairs
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY started_at DESC, call_id DESC) = 1
)
JOIN (SELECT instance_id, min(logged_at) AS up_since FROM all_events GROUP BY ALL) USING (instance_id)
WHERE isfinite(latency_ms) AND latency_ms >= 0 AND isfinite(total_ms) AND total_ms >= 0
GROUP BY ALL
