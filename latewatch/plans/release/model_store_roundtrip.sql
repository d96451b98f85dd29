SELECT artifact_path, model_version, make_timestamp(epoch_us(metadata.trained_at)) AS trained_at, feature_list,
       len(list_distinct([n.tree_no FOR n IN nodes]))::INTEGER AS n_trees,
       coalesce(n_scored, 0) AS n_scored, coalesce(n_high_risk, 0) AS n_high_risk, mean_score
FROM models
LEFT JOIN (
    SELECT artifact_path, count(*) AS n_scored, sum(delay_risk)::BIGINT AS n_high_risk, avg(risk_score) AS mean_score
    FROM order_scores GROUP BY ALL
) USING (artifact_path)
