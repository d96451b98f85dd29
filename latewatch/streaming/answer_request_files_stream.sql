WITH newest AS (SELECT * FROM releases ORDER BY released_at DESC LIMIT 1),
totals AS (
    SELECT intake_id, sum(node_values[step3] ORDER BY tree_no) AS total
    FROM (SELECT *, if(x[places[1]] <= thresholds[1], lefts[1], rights[1]) AS step1,
                 if(x[places[step1]] <= thresholds[step1], lefts[step1], rights[step1]) AS step2,
                 if(x[places[step2]] <= thresholds[step2], lefts[step2], rights[step2]) AS step3
          FROM release_trees SEMI JOIN newest USING (released_at), (SELECT intake_id, x FROM valid_requests))
    GROUP BY ALL
),
sound AS (
    SELECT intake_id, model_version, 1 / (1 + exp(-(base_margin + learning_rate * total))) AS risk_score
    FROM totals, newest WHERE NOT isnan(total)
),
rejected AS (
    SELECT intake_id, coalesce(list(field_name ORDER BY place) FILTER (field_name IS NOT NULL), []) AS error_fields
    FROM request_errors GROUP BY intake_id
)
SELECT intake_id, request_id,
       CASE WHEN NOT is_valid THEN 422 WHEN risk_score IS NULL THEN 500 ELSE 200 END AS http_status,
       (risk_score >= 0.5)::INTEGER AS delay_risk, risk_score, greatest(risk_score, 1 - risk_score) AS confidence,
       model_version, error_fields
FROM requests LEFT JOIN sound USING (intake_id) LEFT JOIN rejected USING (intake_id)
