-- A generated request id has no fixed form, and is null here.
SELECT r.intake_id, r.request_id, if(r.is_valid, 'scored', 'rejected') AS outcome,
       delay_risk, risk_score, confidence, model_version
FROM requests AS r LEFT JOIN current_request_scores USING (intake_id)
