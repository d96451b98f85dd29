WITH records AS (
    SELECT o.order_id, count(c.order_id) AS n_closed, count(*) FILTER (c.label = 0) AS n_on_time,
           n_on_time / nullif(n_closed, 0) AS on_time_rate
    FROM all_orders AS o
    LEFT JOIN (SELECT * FROM all_orders WHERE label IN (0, 1)) AS c
           ON c.vendor_id = o.vendor_id AND c.order_id <> o.order_id AND c.closed_at < o.ordered_at
    GROUP BY o.order_id
),
rebuilt AS (
    SELECT order_id, sum(node_values[step3] ORDER BY tree_no) AS total
    FROM (SELECT *, if(x[places[1]] <= thresholds[1], lefts[1], rights[1]) AS step1,
                 if(x[places[step1]] <= thresholds[step1], lefts[step1], rights[step1]) AS step2,
                 if(x[places[step2]] <= thresholds[step2], lefts[step2], rights[step2]) AS step3
          FROM trees, (SELECT order_id, [x[1], x[2], on_time_rate, x[4], x[5], x[6]] AS x
                       FROM valid_orders JOIN records USING (order_id) WHERE n_closed > 0)
          WHERE artifact_path = 'model/current')
    GROUP BY ALL
)
SELECT records.*, risk_score AS sent_score, 1 / (1 + exp(-(base_margin + learning_rate * total))) AS rebuilt_score,
       (sent_score >= 0.5) <> (rebuilt_score >= 0.5) AS class_changed
FROM records
LEFT JOIN current_order_scores USING (order_id)
LEFT JOIN rebuilt USING (order_id),
(SELECT base_margin, learning_rate FROM models WHERE artifact_path = 'model/current')
