WITH marked AS (
    SELECT *, model_version IS DISTINCT FROM lag(model_version) OVER in_time
              OR delay_risk IS DISTINCT FROM lag(delay_risk) OVER in_time AS opens_span
    FROM traced_predictions
    WINDOW in_time AS (PARTITION BY order_id ORDER BY logged_at, event_id)
),
numbered AS (
    SELECT *, count(*) FILTER (opens_span) OVER (PARTITION BY order_id ORDER BY logged_at, event_id)::INTEGER AS span_no
    FROM marked
)
SELECT order_id, span_no, model_version, delay_risk, count(*) AS n_predictions,
       last(risk_score ORDER BY logged_at, event_id) AS last_score, min(logged_at) AS valid_from,
       lead(min(logged_at)) OVER (PARTITION BY order_id ORDER BY span_no) AS valid_to
FROM numbered
GROUP BY order_id, span_no, model_version, delay_risk
