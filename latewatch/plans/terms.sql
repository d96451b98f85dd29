-- The vocabulary that the SQL statements of the jobs share. Copies count once, and times are UTC.
WITH
features (place, name, minimum, maximum) AS (
    VALUES (1, 'order_qty', 1, NULL), (2, 'lead_time_days', 0, NULL), (3, 'vendor_reliability_score', 0, 1),
           (4, 'days_until_due', 0, NULL), (5, 'historical_delay_rate', 0, 1), (6, 'inventory_buffer_days', 0, NULL)
),

-- Orders. `x` holds the features in standard order.
all_orders AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(ordered_at)) AS ordered_at,
                               make_timestamp(epoch_us(closed_at)) AS closed_at),
           [order_qty::DOUBLE, lead_time_days, vendor_reliability_score,
            days_until_due, historical_delay_rate, inventory_buffer_days] AS x
    FROM order_history
),
order_fields AS (
    SELECT order_id, name AS field_name, x[place] AS value,
           CASE WHEN value IS NULL THEN 'missing'
                WHEN NOT isfinite(value) THEN 'finite_number'
                WHEN value < minimum THEN 'greater_than_equal'
                WHEN value > maximum THEN 'less_than_equal' END AS error_type
    FROM all_orders, features
),
valid_orders AS (
    SELECT * FROM all_orders WHERE order_id NOT IN (SELECT order_id FROM order_fields WHERE error_type IS NOT NULL)
),
labelled_orders AS (SELECT * FROM valid_orders WHERE label IN (0, 1)),

-- Requests. `body` is the payload if it is well-formed; DuckDB alone would also take NaN and trailing commas.
raw_requests AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
                 AND NOT regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[}\]]')
                THEN payload END AS body
    FROM scoring_requests
),
request_members AS (
    SELECT intake_id, m.key, min(m.id) AS first_place, last(m.type ORDER BY m.id) AS kind,
           last(m.value ->> '$' ORDER BY m.id) AS text
    FROM raw_requests, json_each(body) AS m
    GROUP BY ALL
),
request_fields AS (
    SELECT r.intake_id, place, name AS field_name,
           CASE WHEN kind IS NULL THEN 'absent'
                WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN kind = 'VARCHAR' THEN 'string'
                ELSE lower(kind) END AS json_type,
           regexp_extract(text, '^[\s\v]*([+-]?\d+)(\.0+)?[\s\v]*$', 1) AS digits,
           CASE WHEN json_type = 'boolean' THEN (text = 'true')::DOUBLE
                WHEN regexp_full_match(text, '(?i)[\s\v]*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan)[\s\v]*')
                THEN try_cast(regexp_replace(text, '[\s\v]', '', 'g') AS DOUBLE) END AS value,
           CASE WHEN digits <> '' THEN try_cast(digits AS BIGINT) ELSE try_cast(value AS BIGINT) END AS whole_value,
           CASE WHEN json_type = 'absent' THEN 'missing'
                WHEN json_type IN ('null', 'array', 'object') THEN if(place = 1, 'int_type', 'float_type')
                WHEN place = 1 AND json_type = 'string' AND digits = '' THEN 'int_parsing'
                WHEN place = 1 AND value <> floor(value) THEN 'int_from_float'
                WHEN place = 1 AND whole_value IS NULL THEN 'int_parsing_size'
                WHEN value IS NULL THEN 'float_parsing'
                WHEN NOT isfinite(value) THEN 'finite_number'
                WHEN value < minimum THEN 'greater_than_equal'
                WHEN value > maximum THEN 'less_than_equal' END AS error_type
    FROM (SELECT intake_id, features.* FROM raw_requests, features WHERE body IS NOT NULL) AS r
    LEFT JOIN request_members AS m ON m.intake_id = r.intake_id AND m.key = r.name
),
request_errors AS (
    SELECT intake_id, 0 AS place, NULL AS field_name, 'json_invalid' AS error_type FROM raw_requests WHERE body IS NULL
    UNION ALL
    SELECT intake_id, place, field_name, error_type FROM request_fields WHERE error_type IS NOT NULL
    UNION ALL
    SELECT intake_id, 7 + first_place, key, 'extra_forbidden'
    FROM request_members WHERE key NOT IN (SELECT name FROM features)
),
requests AS (SELECT *, intake_id NOT IN (SELECT intake_id FROM request_errors) AS is_valid FROM raw_requests),
valid_requests AS (
    SELECT * FROM requests
    JOIN (SELECT intake_id, list(value ORDER BY place) AS x, first(whole_value ORDER BY place) AS order_qty
          FROM request_fields GROUP BY intake_id) USING (intake_id)
    WHERE is_valid
),

-- Models. `place` is where a split's feature stands in `x`, and a leaf is its own child.
models AS (
    SELECT *, coalesce(metadata.version, 'unknown') AS model_version,
           coalesce(metadata.features, standard) AS feature_list, list_has_all(standard, feature_list) AS is_servable
    FROM model_artifacts, (SELECT list(name ORDER BY place) AS standard FROM features)
),
tree_nodes AS (
    SELECT artifact_path, n.tree_no, n.node_no, n.threshold, n.node_value,
           if(n.feature_no < 0, NULL, list_position(standard, feature_list[n.feature_no + 1])) AS place,
           if(n.feature_no < 0, n.node_no, n.left_no) AS left_no,
           if(n.feature_no < 0, n.node_no, n.right_no) AS right_no
    FROM (SELECT artifact_path, standard, feature_list, unnest(nodes) AS n FROM models WHERE is_servable)
),
trees AS (
    SELECT artifact_path, tree_no, list(place ORDER BY node_no) AS places,
           list(threshold ORDER BY node_no) AS thresholds,
           list(left_no + 1 ORDER BY node_no) AS lefts, list(right_no + 1 ORDER BY node_no) AS rights,
           list(node_value ORDER BY node_no) AS node_values
    FROM tree_nodes GROUP BY ALL
),
walks AS NOT MATERIALIZED (
    SELECT *, if(x[places[1]] <= thresholds[1], lefts[1], rights[1]) AS step1,
           if(x[places[step1]] <= thresholds[step1], lefts[step1], rights[step1]) AS step2,
           if(x[places[step2]] <= thresholds[step2], lefts[step2], rights[step2]) AS step3,
           node_values[step3] AS leaf_value
    FROM trees, (SELECT 'order' AS subject, order_id AS id, x FROM valid_orders
                 UNION ALL SELECT 'request', intake_id, x FROM valid_requests)
),
scores AS NOT MATERIALIZED (
    SELECT subject, id, artifact_path, model_version,
           1 / (1 + exp(-(base_margin + learning_rate * total))) AS risk_score,
           (risk_score >= 0.5)::INTEGER AS delay_risk, greatest(risk_score, 1 - risk_score) AS confidence
    FROM (SELECT subject, id, artifact_path, sum(leaf_value ORDER BY tree_no) AS total FROM walks GROUP BY ALL)
    JOIN models USING (artifact_path)
),
order_scores AS NOT MATERIALIZED (SELECT * FROM valid_orders JOIN scores ON subject = 'order' AND id = order_id),
request_scores AS NOT MATERIALIZED (SELECT * FROM valid_requests JOIN scores ON subject = 'request' AND id = intake_id),
current_order_scores AS (SELECT * FROM order_scores WHERE artifact_path = 'model/current'),
current_request_scores AS (SELECT * FROM request_scores WHERE artifact_path = 'model/current'),

-- Releases, in the form of `models` and `trees`.
releases AS (
    SELECT * REPLACE (make_timestamp(epoch_us(released_at)) AS released_at),
           coalesce(metadata.version, 'unknown') AS model_version, coalesce(metadata.features, standard) AS feature_list
    FROM model_releases, (SELECT list(name ORDER BY place) AS standard FROM features)
),
release_trees AS (
    SELECT released_at, n.tree_no, list(n.threshold ORDER BY n.node_no) AS thresholds,
           list(list_position(standard, feature_list[n.feature_no + 1]) ORDER BY n.node_no) AS places,
           list(if(n.feature_no < 0, n.node_no, n.left_no) + 1 ORDER BY n.node_no) AS lefts,
           list(if(n.feature_no < 0, n.node_no, n.right_no) + 1 ORDER BY n.node_no) AS rights,
           list(n.node_value ORDER BY n.node_no) AS node_values
    FROM (SELECT released_at, standard, feature_list, unnest(nodes) AS n FROM releases)
    GROUP BY ALL
),

-- The online service.
calls AS (SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(started_at)) AS started_at) FROM gateway_calls),
all_events AS (SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(logged_at)) AS logged_at) FROM audit_events),
prediction_events AS (SELECT * FROM all_events WHERE input_schema = 'PredictRequest'),
logged_predictions AS (
    SELECT *, prediction.delay_risk AS delay_risk, prediction.risk_score AS risk_score
    FROM prediction_events WHERE prediction.risk_score BETWEEN 0 AND 1 AND prediction.delay_risk IN (0, 1)
),
traced_predictions AS (
    SELECT * FROM logged_predictions
    JOIN (SELECT request_id, min(order_id) AS order_id FROM calls GROUP BY ALL HAVING count(DISTINCT order_id) = 1)
    USING (request_id)
),
call_event_pairs AS (
    SELECT call_id, event_id, c.revision, started_at, http_status, total_ms, instance_id, latency_ms
    FROM calls AS c
    JOIN prediction_events AS e ON e.request_id = c.request_id AND e.revision = c.revision
    WHERE endpoint = '/predict' AND logged_at BETWEEN started_at AND started_at + INTERVAL 30 SECOND
),
deployments AS (
    SELECT revision, runtime_tag, environment, coalesce(r.artifact_path, 'model/current') AS resolved_path,
           CASE WHEN is_servable THEN 'ready' WHEN NOT is_servable THEN 'missing_features' ELSE 'not_found' END
               AS load_state,
           if(load_state = 'not_found', NULL, coalesce(version_override, model_version)) AS expected_version
    FROM service_revisions AS r
    LEFT JOIN models AS m ON m.artifact_path = coalesce(r.artifact_path, 'model/current')
),
periods AS (
    SELECT *, coalesce(lead(effective_at) OVER (ORDER BY effective_at), 'infinity') AS ends_at
    FROM (SELECT * REPLACE (make_timestamp(epoch_us(effective_at)) AS effective_at) FROM traffic_changes)
),

-- Log lines. The members of `prediction` are listed as if they were top-level, under `inside`.
raw_lines AS (
    SELECT DISTINCT event_id, revision,
           CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{')
                 AND NOT regexp_matches(regexp_replace(raw_line, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[}\]]')
                THEN raw_line END AS body
    FROM log_lines
),
top_members AS (
    SELECT event_id, m.key, last(m.value ORDER BY m.id) AS value FROM raw_lines, json_each(body) AS m GROUP BY ALL
),
line_members AS (
    SELECT event_id, false AS inside, key, value FROM top_members
    UNION ALL
    SELECT event_id, true, m.key, last(m.value ORDER BY m.id)
    FROM top_members AS t, json_each(t.value) AS m
    WHERE t.key = 'prediction' AND json_type(t.value) = 'OBJECT'
    GROUP BY ALL
),
line_values AS (
    SELECT event_id, inside,
           map_from_entries(list((key, value ->> '$')) FILTER (json_type(value) = 'VARCHAR')) AS strings,
           map_from_entries(list((key, try_cast(value ->> '$' AS DOUBLE)))
                            FILTER (json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE'))) AS numbers
    FROM line_members GROUP BY ALL
),
sound_lines AS (
    SELECT *, make_timestamp(epoch_us(try_cast(strings['timestamp'] AS TIMESTAMPTZ))) AS logged_at
    FROM raw_lines JOIN line_values USING (event_id)
    WHERE NOT inside AND logged_at IS NOT NULL AND list_has_all(map_keys(strings), ['level', 'logger', 'message'])
      AND regexp_full_match(strings['timestamp'],
                            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
),
audit_lines AS (
    SELECT l.event_id, revision, logged_at, l.strings['request_id'] AS request_id,
           l.strings['model_version'] AS model_version, l.strings['input_schema'] AS input_schema,
           if(p.numbers['delay_risk'] % 1 = 0, try_cast(p.numbers['delay_risk'] AS INTEGER), NULL) AS delay_risk,
           p.numbers['risk_score'] AS risk_score, p.numbers['confidence'] AS confidence,
           p.strings['status'] AS status, l.numbers['latency_ms'] AS latency_ms
    FROM sound_lines AS l
    LEFT JOIN line_values AS p ON p.event_id = l.event_id AND p.inside
    WHERE l.strings['logger'] = 'app.main'
)
