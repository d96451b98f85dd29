SELECT date_trunc('month', ordered_at)::DATE AS month_start, least(floor(10 * risk_score), 9)::INTEGER AS score_bin,
       count(*) AS n_orders, avg(risk_score) AS mean_score, avg(label) AS late_rate,
       avg((risk_score - label) ** 2) AS brier_score, avg(confidence) AS mean_confidence,
       avg((delay_risk = label)::INTEGER) AS accuracy
FROM current_order_scores
WHERE label IN (0, 1)
GROUP BY ALL
