SELECT event_id, request_id, logged_at, revision, model_version, input_schema, delay_risk, risk_score,
       if(isfinite(latency_ms) AND latency_ms >= 0, latency_ms, NULL) AS latency_ms
FROM all_events LEFT JOIN (SELECT event_id, delay_risk, risk_score FROM logged_predictions) USING (event_id)
WHERE request_id IN (SELECT request_id FROM score_disputes)
