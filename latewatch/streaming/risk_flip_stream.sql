SELECT intake_id, order_id, received_at, risk_score, lag(intake_id) OVER in_time AS previous_intake_id,
       lag(risk_score) OVER in_time AS previous_score, if(delay_risk = 1, 'raised', 'cleared') AS direction
FROM current_request_scores
WHERE order_id IS NOT NULL
WINDOW in_time AS (PARTITION BY order_id ORDER BY received_at, intake_id)
QUALIFY delay_risk <> lag(delay_risk) OVER in_time
