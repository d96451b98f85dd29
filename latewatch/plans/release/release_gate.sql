WITH subjects AS (
    SELECT intake_id, x FROM valid_requests
    UNION ALL SELECT NULL, [250, 12, 0.82, 8, 0.15, 4]::DOUBLE[]
),
totals AS (
    SELECT released_at, intake_id, sum(node_values[step3] ORDER BY tree_no) AS total
    FROM (SELECT *, if(x[places[1]] <= thresholds[1], lefts[1], rights[1]) AS step1,
                 if(x[places[step1]] <= thresholds[step1], lefts[step1], rights[step1]) AS step2,
                 if(x[places[step2]] <= thresholds[step2], lefts[step2], rights[step2]) AS step3
          FROM release_trees, subjects)
    GROUP BY ALL
),
checked AS (
    SELECT released_at, model_version, intake_id,
           if(isnan(total), NULL, 1 / (1 + exp(-(base_margin + learning_rate * total)))) AS sound_score
    FROM totals JOIN releases USING (released_at)
)
SELECT released_at, model_version, (SELECT count(*) FROM requests WHERE NOT is_valid) AS n_rejected,
       count(intake_id) FILTER (sound_score IS NULL) AS n_withheld,
       min(intake_id) FILTER (sound_score IS NULL) AS first_withheld_id,
       count(intake_id) FILTER (sound_score IS NOT NULL) AS n_delivered,
       avg(sound_score) FILTER (intake_id IS NOT NULL) AS mean_score,
       n_delivered AS n_audited,
       max(sound_score) FILTER (intake_id IS NULL) AS smoke_score,
       smoke_score IS NOT NULL AND n_withheld = 0 AS passed
FROM checked
GROUP BY released_at, model_version
