SELECT source_system, received_at::DATE AS received_date, count(DISTINCT intake_id) AS n_requests,
       count(DISTINCT intake_id) FILTER (error_type IS NOT NULL) AS n_rejected,
       n_rejected / n_requests AS rejection_rate,
       count(DISTINCT intake_id) FILTER (error_type = 'json_invalid') AS n_malformed,
       count(DISTINCT intake_id) FILTER (error_type = 'missing') AS n_missing_field,
       count(DISTINCT intake_id) FILTER (error_type = 'extra_forbidden') AS n_unknown_field,
       count(DISTINCT intake_id) FILTER (error_type NOT IN ('json_invalid', 'missing', 'extra_forbidden'))
           AS n_bad_value
FROM raw_requests LEFT JOIN request_errors USING (intake_id)
GROUP BY source_system, received_date
