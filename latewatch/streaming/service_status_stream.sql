SELECT model_version, max(logged_at) FILTER (input_schema = 'PredictRequest') AS last_prediction_at,
       last(event_id ORDER BY logged_at, event_id) FILTER (input_schema = 'PredictRequest') AS last_event_id,
       max(logged_at) AS last_seen_at
FROM all_events
WHERE model_version IS NOT NULL
GROUP BY model_version
