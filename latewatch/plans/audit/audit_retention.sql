SELECT event_id, log_date, if(kept_for IS NULL, 'archive', 'table') AS stored_in, kept_for
FROM (
    SELECT event_id, logged_at::DATE AS log_date,
           CASE WHEN log_date >= (SELECT max(logged_at)::DATE - 42 FROM all_events) THEN 'recent'
                WHEN request_id IN (SELECT request_id FROM score_disputes) THEN 'disputed_request'
                WHEN event_id IN (SELECT event_id FROM traced_predictions SEMI JOIN score_disputes USING (order_id))
                THEN 'disputed_order' END AS kept_for
    FROM all_events
)
