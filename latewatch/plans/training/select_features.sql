SELECT order_id, [x[list_position(standard, f)] FOR f IN feature_list] AS feature_values,
       if(label IN (0, 1), label, NULL) AS label
FROM valid_orders, models
WHERE artifact_path = 'model/candidate'
