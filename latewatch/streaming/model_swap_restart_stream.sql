SELECT intake_id, model_version, risk_score, delay_risk
FROM request_scores
WHERE artifact_path IN ('model/current', 'model/candidate')
  AND artifact_path = if(received_at < (SELECT max(effective_at) FROM periods), 'model/current', 'model/candidate')
