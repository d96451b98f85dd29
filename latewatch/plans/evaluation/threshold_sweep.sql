WITH counts AS (
    SELECT artifact_path, pct::INTEGER AS threshold_pct,
           count(*) FILTER (risk_score >= pct / 100 AND label = 1) AS tp,
           count(*) FILTER (risk_score >= pct / 100 AND label = 0) AS fp,
           count(*) FILTER (risk_score < pct / 100 AND label = 1) AS fn
    FROM models LEFT JOIN order_scores USING (artifact_path), range(101) AS cutoffs (pct)
    WHERE artifact_path IN ('model/current', 'model/candidate')
    GROUP BY ALL
)
SELECT artifact_path, threshold_pct, tp + fp AS n_flagged, fp AS n_false_alarms, fn AS n_missed,
       if(tp = 0, 0, tp / (tp + fp)) AS "precision", if(tp = 0, 0, tp / (tp + fn)) AS recall,
       if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1_score,
       row_number() OVER (PARTITION BY artifact_path ORDER BY f1_score DESC, threshold_pct) = 1 AS is_best
FROM counts
