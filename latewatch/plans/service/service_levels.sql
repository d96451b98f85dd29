SELECT started_at::DATE AS call_date, revision, endpoint, count(*) AS n_calls,
       count(*) FILTER (http_status = 422) AS n_rejected, count(*) FILTER (http_status >= 500) AS n_failed,
       avg((http_status >= 400)::INTEGER) AS error_rate, quantile_cont(ms, 0.5) AS p50_ms,
       quantile_cont(ms, 0.95) AS p95_ms, quantile_cont(ms, 0.99) AS p99_ms, count(*) FILTER (ms >= 1000) AS n_slow
FROM (SELECT *, if(isfinite(total_ms) AND total_ms >= 0, total_ms, NULL) AS ms FROM calls)
WHERE endpoint IN ('/predict', '/health')
GROUP BY ALL
