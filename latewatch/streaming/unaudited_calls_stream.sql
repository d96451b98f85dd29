SELECT call_id, request_id, revision, started_at, order_id
FROM calls
WHERE endpoint = '/predict' AND http_status = 200 AND call_id NOT IN (SELECT call_id FROM call_event_pairs)
