WITH replayed AS (
    SELECT revision, s.delay_risk AS replay_class, runtime_tag, p.delay_risk AS logged_class,
           if(abs(s.risk_score - p.risk_score) <= 1e-9, 0, abs(s.risk_score - p.risk_score)) AS gap
    FROM traced_predictions AS p
    JOIN deployments USING (revision)
    JOIN order_scores AS s ON s.order_id = p.order_id AND s.artifact_path = resolved_path
)
SELECT revision, replay_class, runtime_tag, count(*) AS n_replayed, count(*) FILTER (gap > 0) AS n_mismatched,
       count(*) FILTER (logged_class <> replay_class) AS n_flipped, avg(gap) AS mean_gap, max(gap) AS max_gap
FROM replayed
GROUP BY ALL
