SELECT vendor_id, count(*) AS n_orders, sum(delay_risk)::BIGINT AS n_high_risk, avg(risk_score) AS mean_score,
       rank() OVER (ORDER BY sum(delay_risk) DESC) AS risk_rank
FROM current_order_scores
WHERE vendor_id IS NOT NULL
GROUP BY vendor_id
