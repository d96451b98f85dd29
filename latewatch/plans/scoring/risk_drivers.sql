WITH steps AS (
    SELECT id, unnest([places[1], places[step1], places[step2]]) AS place,
           unnest([node_values[step1] - node_values[1], node_values[step2] - node_values[step1],
                   node_values[step3] - node_values[step2]]) AS credit
    FROM walks WHERE subject = 'order' AND artifact_path = 'model/current'
)
SELECT order_id, name AS feature_name, x[place] AS feature_value, learning_rate * coalesce(credit, 0) AS contribution,
       row_number() OVER (PARTITION BY order_id ORDER BY contribution DESC, place)::INTEGER AS driver_rank
FROM (SELECT * FROM current_order_scores, features WHERE delay_risk = 1)
JOIN models USING (artifact_path)
LEFT JOIN (SELECT id, place, sum(credit) AS credit FROM steps GROUP BY ALL) USING (id, place)
