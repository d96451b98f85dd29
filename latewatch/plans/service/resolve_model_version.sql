SELECT revision, resolved_path, load_state, expected_version, count(event_id) AS n_stamped,
       count(event_id) FILTER (model_version IS DISTINCT FROM expected_version) AS n_misstamped,
       count(DISTINCT instance_id) FILTER (model_version IS DISTINCT FROM expected_version) AS n_bad_instances
FROM deployments LEFT JOIN (SELECT * FROM all_events WHERE model_version IS NOT NULL) USING (revision)
GROUP BY ALL
