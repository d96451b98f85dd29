SELECT revision, 'healthy' AS status, expected_version AS model_version,
       coalesce(environment, 'development') AS environment,
       max(logged_at) FILTER (input_schema = 'PredictRequest') AS last_prediction_at,
       count(*) FILTER (input_schema = 'PredictRequest') AS n_predictions,
       count(*) FILTER (input_schema = 'health') AS n_health_checks
FROM deployments LEFT JOIN all_events USING (revision)
WHERE load_state <> 'not_found'
GROUP BY ALL
