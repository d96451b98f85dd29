WITH withdrawn AS (
    SELECT r.revision
    FROM periods AS earlier
    JOIN periods AS later ON later.effective_at = earlier.ends_at
    JOIN service_revisions AS r ON r.revision IN (earlier.stable_revision, earlier.canary_revision)
    JOIN service_revisions AS s ON s.revision = later.stable_revision
    WHERE r.revision IS DISTINCT FROM later.canary_revision AND s.deployed_at < r.deployed_at
),
standing AS (
    SELECT * FROM traced_predictions
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY logged_at DESC, event_id DESC) = 1
)
SELECT order_id, revision, event_id, s.risk_score AS old_score, c.risk_score AS new_score,
       s.delay_risk <> c.delay_risk AS class_changed
FROM standing AS s LEFT JOIN current_order_scores AS c USING (order_id)
WHERE revision IN (SELECT revision FROM withdrawn)
