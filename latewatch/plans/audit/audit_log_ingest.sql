SELECT event_id,
       CASE WHEN a.logged_at IS NOT NULL THEN 'audit' WHEN s.logged_at IS NOT NULL THEN 'diagnostic'
            ELSE 'unreadable' END AS line_kind,
       s.logged_at, s.strings['message'] AS message, request_id, model_version, input_schema,
       delay_risk, risk_score, confidence, status, latency_ms
FROM raw_lines LEFT JOIN sound_lines AS s USING (event_id) LEFT JOIN audit_lines AS a USING (event_id)
