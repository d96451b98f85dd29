WITH samples AS (
    SELECT log_date, risk_score, logged_at::DATE = log_date AS is_own
    FROM (SELECT DISTINCT logged_at::DATE AS log_date FROM logged_predictions)
    JOIN logged_predictions ON logged_at::DATE BETWEEN log_date - 7 AND log_date
),
stepped AS (
    SELECT *, count(*) FILTER (is_own) OVER upward / count(*) FILTER (is_own) OVER whole_day AS own_share,
           count(*) FILTER (NOT is_own) OVER upward / nullif(count(*) FILTER (NOT is_own) OVER whole_day, 0)
               AS baseline_share
    FROM samples
    WINDOW whole_day AS (PARTITION BY log_date), upward AS (PARTITION BY log_date ORDER BY risk_score)
)
SELECT log_date, count(*) FILTER (is_own) AS n_predictions, avg(risk_score) FILTER (is_own) AS mean_score,
       count(*) FILTER (NOT is_own) AS n_baseline, avg(risk_score) FILTER (NOT is_own) AS baseline_mean,
       max(abs(own_share - baseline_share)) AS ks_distance
FROM stepped
GROUP BY log_date
