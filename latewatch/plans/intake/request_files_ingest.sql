SELECT intake_id, request_id, received_at, source_system, order_id, order_qty, x[2] AS lead_time_days,
       x[3] AS vendor_reliability_score, x[4] AS days_until_due, x[5] AS historical_delay_rate,
       x[6] AS inventory_buffer_days
FROM valid_requests
