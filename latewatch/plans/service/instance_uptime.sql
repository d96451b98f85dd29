WITH instances AS (
    SELECT revision, instance_id, min(logged_at) AS first_seen_at, max(logged_at) AS last_seen_at,
           (epoch_us(last_seen_at) - epoch_us(first_seen_at)) / 1e6 AS uptime_seconds,
           count(*) FILTER (input_schema = 'PredictRequest') AS n_predictions,
           max(logged_at) FILTER (input_schema = 'PredictRequest') AS last_prediction_at
    FROM all_events GROUP BY revision, instance_id
)
SELECT *, (SELECT count(*) FROM instances AS other
           WHERE other.revision = i.revision AND i.first_seen_at BETWEEN other.first_seen_at AND other.last_seen_at)
               AS n_running
FROM instances AS i
