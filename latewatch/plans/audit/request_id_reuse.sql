SELECT request_id, count(*) AS n_calls, count(*) FILTER (http_status = 200) AS n_served,
       count(DISTINCT order_id) AS n_orders, count(DISTINCT source_system) AS n_sources,
       min(started_at) AS first_at, max(started_at) AS last_at,
       CASE n_orders WHEN 0 THEN 'unknown' WHEN 1 THEN 'retry' ELSE 'collision' END AS reuse_kind
FROM calls
WHERE request_id IS NOT NULL
GROUP BY request_id
HAVING n_calls >= 2
