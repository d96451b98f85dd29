SELECT * FROM (
    SELECT order_id, 'online' AS origin, event_id AS source_id, logged_at AS scored_at, delay_risk, risk_score,
           model_version
    FROM traced_predictions
    UNION ALL
    SELECT order_id, 'batch', intake_id, received_at, delay_risk, risk_score, model_version
    FROM current_request_scores WHERE order_id IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY scored_at DESC, origin, source_id DESC) = 1
