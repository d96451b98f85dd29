SELECT effective_at, canary_percent, count(*) FILTER (revision = stable_revision) AS n_stable,
       count(*) FILTER (revision = canary_revision) AS n_canary, count(call_id) - n_stable - n_canary AS n_stray,
       100 * n_canary / nullif(count(call_id), 0) AS observed_percent,
       max(started_at) FILTER (revision <> stable_revision AND revision IS DISTINCT FROM canary_revision)
           AS last_stray_at
FROM periods
LEFT JOIN calls ON revision IS NOT NULL AND started_at >= effective_at AND started_at < ends_at
GROUP BY effective_at, canary_percent
