WITH last_words AS (
    SELECT revision, delay_risk, risk_score, label
    FROM traced_predictions JOIN all_orders USING (order_id)
    WHERE label IN (0, 1) AND closed_at > logged_at
    QUALIFY row_number() OVER (PARTITION BY revision, order_id ORDER BY logged_at DESC, event_id DESC) = 1
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY revision ORDER BY risk_score)
              + (count(*) OVER (PARTITION BY revision, risk_score) - 1) / 2 AS mid_rank
    FROM last_words
)
SELECT revision, count(*) AS n_orders, sum(label)::BIGINT AS n_late, avg((delay_risk = label)::INTEGER) AS accuracy,
       coalesce(avg(label) FILTER (delay_risk = 1), 0) AS "precision",
       coalesce(avg(delay_risk) FILTER (label = 1), 0) AS recall,
       coalesce(2 * sum(label * delay_risk) / nullif(sum(label + delay_risk), 0), 0) AS f1_score,
       (avg(mid_rank) FILTER (label = 1) - (n_late + 1) / 2) / nullif(n_orders - n_late, 0) AS auc
FROM ranked
GROUP BY revision
