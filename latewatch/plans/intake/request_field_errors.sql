SELECT intake_id, row_number() OVER (PARTITION BY intake_id ORDER BY place)::INTEGER AS error_no,
       request_id, field_name, error_type
FROM request_errors JOIN raw_requests USING (intake_id)
