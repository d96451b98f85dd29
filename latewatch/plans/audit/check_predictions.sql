WITH checked AS (
    SELECT event_id, revision, model_version AS stamped, prediction AS p,
           coalesce(prediction.delay_risk IN (0, 1), false) AS class_ok,
           coalesce(prediction.risk_score BETWEEN 0 AND 1, false) AS score_ok,
           coalesce(prediction.confidence BETWEEN 0 AND 1, false) AS confidence_ok
    FROM prediction_events
)
SELECT event_id, rule_name, revision
FROM checked, LATERAL (VALUES
    ('bad_class', NOT class_ok),
    ('bad_score', NOT score_ok),
    ('bad_confidence', NOT confidence_ok),
    ('no_version', p.model_version IS NULL),
    ('class_mismatch', class_ok AND score_ok AND (p.delay_risk = 1) <> (p.risk_score >= 0.5)),
    ('confidence_mismatch',
     score_ok AND confidence_ok AND abs(p.confidence - greatest(p.risk_score, 1 - p.risk_score)) > 1e-9),
    ('version_mismatch', p.model_version <> stamped)
) AS rules (rule_name, is_broken)
WHERE p IS NOT NULL AND is_broken
UNION ALL
SELECT event_id, 'no_prediction', revision FROM checked WHERE p IS NULL
