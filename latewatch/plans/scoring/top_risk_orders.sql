SELECT vendor_id, row_number() OVER (PARTITION BY vendor_id ORDER BY risk_score DESC, order_id)::INTEGER AS risk_rank,
       order_id, risk_score, days_until_due, count(*) OVER (PARTITION BY vendor_id) AS n_open_high_risk
FROM current_order_scores
WHERE closed_at IS NULL AND vendor_id IS NOT NULL AND delay_risk = 1
QUALIFY risk_rank <= 10
