WITH answers AS (
    SELECT intake_id, coalesce(make_timestamp(epoch_us(landed_at)), received_at)::DATE AS landing_day,
           if(artifact_path = 'model/candidate', 'canary', 'stable') AS arm, model_version, risk_score, delay_risk,
           (arm = 'canary') = (intake_id % 10 = 0) AS serves_while_watching,
           if(arm = 'canary', canary_ms, stable_ms) AS ms
    FROM request_scores LEFT JOIN (SELECT DISTINCT * FROM request_handling) USING (intake_id)
    WHERE artifact_path IN ('model/current', 'model/candidate')
),
days AS (SELECT landing_day AS day, row_number() OVER (ORDER BY landing_day) AS day_no FROM answers GROUP BY 1),
so_far AS (
    SELECT *, count(*) FILTER (arm = 'stable') OVER whole AS n_stable,
           count(*) FILTER (arm = 'canary') OVER whole AS n_canary,
           count(*) FILTER (arm = 'stable') OVER upward AS stable_below,
           count(*) FILTER (arm = 'canary') OVER upward AS canary_below
    FROM days JOIN answers ON landing_day <= day AND serves_while_watching
    WINDOW whole AS (PARTITION BY day), upward AS (PARTITION BY day ORDER BY risk_score)
),
judged AS (
    SELECT day,
           CASE WHEN 100 * count(*) FILTER (arm = 'canary' AND NOT risk_score BETWEEN 0 AND 1) > n_canary
                  OR quantile_cont(ms, 0.95) FILTER (arm = 'canary' AND isfinite(ms) AND ms >= 0)
                     > 2 * quantile_cont(ms, 0.95) FILTER (arm = 'stable' AND isfinite(ms) AND ms >= 0)
                  OR 4 * max(abs(stable_below * n_canary - canary_below * n_stable)) > n_stable * n_canary
                THEN 'rolled_back' WHEN day_no >= 3 THEN 'promoted' END AS state
    FROM so_far WHERE n_canary >= 50
    GROUP BY day, day_no, n_stable, n_canary
),
verdict AS (SELECT min(day) AS day, arg_min(state, day) AS state FROM judged WHERE state IS NOT NULL)
SELECT intake_id, landing_day, if(landing_day > day, state, 'watching') AS rollout_state,
       arm, model_version, risk_score, delay_risk
FROM answers, verdict
WHERE if(rollout_state = 'watching', serves_while_watching, (arm = 'canary') = (state = 'promoted'))
