SELECT order_id, count(*) AS n_rejected, min(received_at) AS rejected_since,
       last(intake_id ORDER BY received_at, intake_id) AS last_intake_id,
       last(source_system ORDER BY received_at, intake_id) AS source_system, max(valid_at) AS last_valid_at
FROM (
    SELECT *, bool_or(is_valid) OVER (PARTITION BY order_id ORDER BY received_at DESC, intake_id DESC) AS is_resolved,
           max(received_at) FILTER (is_valid) OVER (PARTITION BY order_id) AS valid_at
    FROM requests WHERE order_id IS NOT NULL
)
WHERE NOT is_resolved
GROUP BY order_id
