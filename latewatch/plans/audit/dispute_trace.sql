WITH candidates AS (
    SELECT * FROM (
        SELECT dispute_id, opened_at, 'request_id' AS matched_by, event_id, logged_at, model_version, risk_score,
               revision
        FROM score_disputes JOIN logged_predictions USING (request_id)
        UNION ALL
        SELECT dispute_id, opened_at, 'order_id', event_id, logged_at, model_version, risk_score, revision
        FROM score_disputes JOIN traced_predictions USING (order_id)
    )
    WHERE epoch_us(logged_at) <= epoch_us(opened_at)
),
answers AS (
    SELECT *, count(*) OVER (PARTITION BY dispute_id, matched_by) AS n_candidates FROM candidates
    QUALIFY row_number() OVER (PARTITION BY dispute_id ORDER BY matched_by DESC, logged_at DESC, event_id DESC) = 1
)
SELECT dispute_id, coalesce(matched_by, 'none') AS matched_by, coalesce(n_candidates, 0) AS n_candidates,
       event_id, logged_at, model_version, risk_score, commit_sha
FROM score_disputes LEFT JOIN answers USING (dispute_id) LEFT JOIN service_revisions USING (revision)
