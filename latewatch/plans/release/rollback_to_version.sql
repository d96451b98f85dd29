WITH commands AS (
    SELECT effective_at, ends_at, if(load_state = 'ready', d.revision, NULL) AS accepted
    FROM periods LEFT JOIN deployments AS d ON d.revision = coalesce(canary_revision, stable_revision)
),
states AS (
    SELECT effective_at, ends_at, last_value(accepted IGNORE NULLS) OVER so_far AS revision,
           (count(DISTINCT accepted) OVER so_far)::INTEGER AS n_stored,
           CASE WHEN accepted IS NULL THEN 'refused'
                WHEN accepted = lag(accepted IGNORE NULLS) OVER so_far THEN 'unchanged'
                WHEN effective_at > min(effective_at) OVER (PARTITION BY accepted) THEN 'rolled_back'
                ELSE 'published' END AS action
    FROM commands WINDOW so_far AS (ORDER BY effective_at)
)
SELECT effective_at, action, revision, commit_sha, expected_version AS model_version, n_stored,
       count(risk_score) AS n_scored, avg(risk_score) AS mean_score
FROM states
LEFT JOIN deployments USING (revision)
LEFT JOIN (SELECT revision, commit_sha FROM service_revisions) USING (revision)
LEFT JOIN order_scores ON artifact_path = resolved_path AND ordered_at >= effective_at AND ordered_at < ends_at
GROUP BY effective_at, action, revision, commit_sha, expected_version, n_stored
