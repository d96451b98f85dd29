SELECT event_id, logged_at::DATE AS log_date, logged_at, revision, request_id, model_version, input_schema,
       risk_score, latency_ms
FROM audit_lines
