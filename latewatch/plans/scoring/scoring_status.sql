SELECT 'healthy' AS status, (SELECT model_version FROM models WHERE artifact_path = 'model/current') AS model_version,
       'development' AS environment, max(received_at) AS last_prediction_at, count(*) AS n_predictions
FROM valid_requests
