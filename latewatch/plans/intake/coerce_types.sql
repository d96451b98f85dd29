SELECT source_system, count(DISTINCT intake_id) AS n_valid,
       count(DISTINCT intake_id) FILTER (json_type = 'string') AS n_with_string,
       count(DISTINCT intake_id) FILTER (json_type = 'boolean') AS n_with_boolean,
       count(DISTINCT intake_id) FILTER (json_type <> 'number') / n_valid AS converted_share
FROM requests JOIN request_fields USING (intake_id)
WHERE is_valid
GROUP BY source_system
