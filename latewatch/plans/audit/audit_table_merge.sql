SELECT logged_at::DATE AS log_date, revision, count(*) AS n_events, count(*) FILTER (is_inserted) AS n_inserted,
       count(*) FILTER (input_schema = 'PredictRequest') AS n_predictions, count(DISTINCT request_id) AS n_request_ids,
       max(logged_at) AS last_logged_at
FROM (
    SELECT logged_at, revision, input_schema, request_id, false AS is_inserted FROM all_events
    UNION ALL
    SELECT logged_at, revision, input_schema, request_id, true FROM audit_lines ANTI JOIN all_events USING (event_id)
)
GROUP BY ALL
