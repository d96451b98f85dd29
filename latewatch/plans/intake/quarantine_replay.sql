-- A value as it was written is the run of pieces between a top-level colon and the next top-level comma.
WITH pieces AS (
    SELECT intake_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS piece_no
    FROM (SELECT intake_id, regexp_extract_all(body, '"(?:[^"\\]|\\.)*"|[^"\[\]{},:]+|.') AS parts
          FROM requests WHERE NOT is_valid)
),
nested_pieces AS (
    SELECT *, sum((piece IN ('{', '['))::INTEGER - (piece IN ('}', ']'))::INTEGER) OVER so_far AS depth
    FROM pieces WINDOW so_far AS (PARTITION BY intake_id ORDER BY piece_no)
),
member_texts AS (
    SELECT intake_id, member_no,
           regexp_extract(string_agg(piece, '' ORDER BY piece_no), '(?s)^[{,]\s*("(?:[^"\\]|\\.)*")\s*:\s*(.*?)\s*$',
                          ['key', 'written']) AS member
    FROM (SELECT *, count_if(piece = ',' AND depth = 1) OVER (PARTITION BY intake_id ORDER BY piece_no) AS member_no
          FROM nested_pieces WHERE depth > 0)
    GROUP BY ALL
),
sent_members AS (
    SELECT intake_id, member_no, nullif(member.key, '') ->> '$' AS key, member.written AS written FROM member_texts
),
fixed_members AS (
    SELECT intake_id, member_no, written,
           if(key = 'lead_time' AND NOT bool_or(key = 'lead_time_days') OVER (PARTITION BY intake_id),
              'lead_time_days', key) AS key
    FROM sent_members WHERE key NOT IN ('plant_code', 'currency')
),
fixed_requests AS (
    SELECT intake_id, received_at,
           if(body IS NULL, NULL,
              '{' || coalesce((SELECT string_agg(to_json(key) || ':' || written, ',' ORDER BY member_no)
                               FROM fixed_members AS m WHERE m.intake_id = r.intake_id), '') || '}') AS payload
    FROM requests AS r WHERE NOT is_valid
),
inputs AS (SELECT intake_id, key AS field_name, arg_max(written, member_no) AS written FROM fixed_members GROUP BY ALL)
SELECT * FROM (
    WITH scoring_requests AS (FROM fixed_requests)
    SELECT * FROM (
        {terms}
        SELECT intake_id, 'recovered' AS outcome, delay_risk, risk_score,
               []::VARCHAR[] AS error_fields, []::VARCHAR[] AS error_inputs
        FROM current_request_scores
        UNION ALL
        SELECT intake_id, 'quarantined', NULL, NULL,
               coalesce(list(field_name ORDER BY place) FILTER (field_name IS NOT NULL), []),
               coalesce(list(coalesce(written, '') ORDER BY place) FILTER (field_name IS NOT NULL), [])
        FROM request_errors LEFT JOIN inputs USING (intake_id, field_name)
        GROUP BY intake_id
    )
)
