SELECT order_id, vendor_id, delay_risk, risk_score, confidence, model_version FROM current_order_scores
