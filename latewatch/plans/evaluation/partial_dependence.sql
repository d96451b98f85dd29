WITH grid AS (
    SELECT place, name AS feature_name, grid_pct, sorted[(len(sorted) * grid_pct + 99) // 100] AS grid_value
    FROM (SELECT place, name, list(x[place] ORDER BY x[place]) AS sorted FROM valid_orders, features GROUP BY ALL),
         unnest([5, 25, 50, 75, 95]) AS percents (grid_pct)
),
what_if AS (
    SELECT order_id, grid.*, [if(i = place, grid_value, x[i]) FOR i IN range(1, 7)] AS y FROM valid_orders, grid
),
walked AS (
    SELECT *, if(y[places[1]] <= thresholds[1], lefts[1], rights[1]) AS step1,
           if(y[places[step1]] <= thresholds[step1], lefts[step1], rights[step1]) AS step2,
           if(y[places[step2]] <= thresholds[step2], lefts[step2], rights[step2]) AS step3
    FROM what_if, trees WHERE artifact_path = 'model/current'
),
scored AS (
    SELECT *, 1 / (1 + exp(-(base_margin + learning_rate * total))) AS score
    FROM (SELECT artifact_path, order_id, feature_name, grid_pct, grid_value, sum(node_values[step3]) AS total
          FROM walked GROUP BY ALL)
    JOIN models USING (artifact_path)
)
SELECT feature_name, grid_pct, grid_value, avg(score) AS mean_score, count(*) FILTER (score >= 0.5) AS n_high_risk
FROM scored
GROUP BY ALL
