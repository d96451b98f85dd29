-- A generated request id has no fixed form, and is null here.
SELECT r.intake_id, r.request_id, r.request_id IS NULL AS id_generated, if(r.is_valid, 'scored', 'rejected') AS outcome,
       (SELECT count(*) FROM request_errors AS e WHERE e.intake_id = r.intake_id)::INTEGER AS n_errors,
       delay_risk, risk_score, confidence, model_version
FROM requests AS r LEFT JOIN current_request_scores USING (intake_id)
