-- A generated request id has no fixed form, and is null here. The measured latency is left out.
SELECT 'PredictRequest' AS input_schema, intake_id AS source_id, received_at AS logged_at, request_id,
       'Prediction completed' AS message, model_version, risk_score,
       NULL AS status, NULL AS environment, NULL AS last_prediction_at
FROM current_request_scores
UNION ALL
SELECT 'health', call_id, started_at, request_id, 'Health check completed',
       (SELECT model_version FROM models WHERE artifact_path = 'model/current'), NULL, 'healthy', 'development',
       (SELECT max(received_at) FROM requests WHERE is_valid AND received_at <= started_at)
FROM calls WHERE endpoint = '/health'
