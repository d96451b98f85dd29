SELECT artifact_path,
       coalesce(array_to_string([f FOR f IN feature_list IF NOT list_contains(json_keys(body), f)], ', '), '')
           AS missing_features,
       coalesce(array_to_string(feature_list, ', '), '') AS expected_features, count(*) AS n_requests
FROM models, raw_requests
WHERE body IS NOT NULL
GROUP BY ALL
