SELECT effective_at, arm, a.revision, gateway.*, answers.*
FROM (SELECT *, unnest(['stable', 'canary']) AS arm, unnest([stable_revision, canary_revision]) AS revision
      FROM periods WHERE canary_revision IS NOT NULL) AS a,
LATERAL (
    SELECT count(*) FILTER (endpoint = '/predict') AS n_calls,
           avg((http_status >= 400)::INTEGER) FILTER (endpoint = '/predict') AS error_rate,
           quantile_cont(total_ms, 0.95) FILTER (endpoint = '/health' AND isfinite(total_ms) AND total_ms >= 0)
               AS health_p95_ms
    FROM calls AS c WHERE c.revision = a.revision AND started_at >= effective_at AND started_at < ends_at
) AS gateway,
LATERAL (
    SELECT count(*) AS n_predictions, avg(risk_score) AS mean_score, avg(delay_risk) AS high_risk_share
    FROM logged_predictions AS p WHERE p.revision = a.revision AND logged_at >= effective_at AND logged_at < ends_at
) AS answers
