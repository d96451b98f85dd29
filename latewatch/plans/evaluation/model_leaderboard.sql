WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY artifact_path ORDER BY risk_score)
              + (count(*) OVER (PARTITION BY artifact_path, risk_score) - 1) / 2 AS mid_rank
    FROM order_scores WHERE label IN (0, 1)
)
SELECT artifact_path, model_version,
       count(*) FILTER (delay_risk = 1 AND label = 1) AS tp, count(*) FILTER (delay_risk = 1 AND label = 0) AS fp,
       count(*) FILTER (delay_risk = 0 AND label = 1) AS fn, count(*) FILTER (delay_risk = 0 AND label = 0) AS tn,
       (tp + tn) / count(*) AS accuracy, if(tp = 0, 0, tp / (tp + fp)) AS "precision",
       if(tp = 0, 0, tp / (tp + fn)) AS recall, if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1_score,
       (avg(mid_rank) FILTER (label = 1) - (tp + fn + 1) / 2) / nullif(fp + tn, 0) AS auc
FROM ranked
GROUP BY artifact_path, model_version
