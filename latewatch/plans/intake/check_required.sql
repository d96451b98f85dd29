WITH lacking AS (
    SELECT intake_id, source_system, field_name
    FROM request_errors JOIN raw_requests USING (intake_id) WHERE error_type = 'missing'
),
aliases AS (
    SELECT source_system, l.field_name, e.field_name AS key, count(*) AS n
    FROM lacking AS l JOIN request_errors AS e USING (intake_id)
    WHERE error_type = 'extra_forbidden'
    GROUP BY source_system, l.field_name, key
    QUALIFY row_number() OVER (PARTITION BY source_system, l.field_name ORDER BY n DESC, key) = 1
)
SELECT l.source_system, l.field_name, count(*) AS n_requests, key AS likely_alias, coalesce(n, 0) AS n_with_alias
FROM lacking AS l
LEFT JOIN aliases AS a ON a.source_system IS NOT DISTINCT FROM l.source_system AND a.field_name = l.field_name
GROUP BY ALL
