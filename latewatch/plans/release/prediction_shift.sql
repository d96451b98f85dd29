SELECT a.delay_risk AS current_class, count(*) AS n_orders, count(*) FILTER (a.delay_risk <> b.delay_risk) AS n_flipped,
       count(*) FILTER (abs(b.risk_score - a.risk_score) >= 0.03) AS n_shifted,
       avg(a.risk_score) AS mean_current_score, avg(b.risk_score) AS mean_candidate_score,
       avg(abs(b.risk_score - a.risk_score)) AS mean_abs_shift, max(abs(b.risk_score - a.risk_score)) AS max_abs_shift
FROM current_order_scores AS a JOIN order_scores AS b USING (order_id)
WHERE b.artifact_path = 'model/candidate'
GROUP BY ALL
