WITH weekly AS (
    SELECT source_system, date_trunc('week', received_at)::DATE AS week_start, field_name, json_type,
           count(*) AS n_requests
    FROM request_fields JOIN raw_requests USING (intake_id)
    GROUP BY ALL
),
shares AS (
    SELECT *,
           n_requests / sum(n_requests) OVER (PARTITION BY source_system, week_start, field_name) AS share FROM weekly
)
SELECT *, (SELECT sum(if(p.json_type = s.json_type, p.share, 0)) FROM shares AS p
           WHERE p.source_system IS NOT DISTINCT FROM s.source_system AND p.field_name = s.field_name
             AND p.week_start = s.week_start - 7) AS previous_share
FROM shares AS s
