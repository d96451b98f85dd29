WITH totals AS (
    SELECT id AS order_id, tree_no + 1 AS n_trees, sum(leaf_value) OVER (PARTITION BY id ORDER BY tree_no) AS total
    FROM walks WHERE subject = 'order' AND artifact_path = 'model/current'
    UNION ALL
    SELECT order_id, 0, 0 FROM valid_orders
),
stages AS (
    SELECT order_id, n_trees, label, 1 / (1 + exp(-(base_margin + learning_rate * total))) AS p
    FROM totals JOIN labelled_orders USING (order_id), models
    WHERE artifact_path = 'model/current'
)
SELECT n_trees, avg(-ln(if(label = 1, p, 1 - p))) AS log_loss, avg(((p >= 0.5) = (label = 1))::INTEGER) AS accuracy,
       count(*) FILTER ((p >= 0.5) <> (final_p >= 0.5)) AS n_differing
FROM stages JOIN (SELECT order_id, arg_max(p, n_trees) AS final_p FROM stages GROUP BY ALL) USING (order_id)
GROUP BY n_trees
