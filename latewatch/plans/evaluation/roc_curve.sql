WITH points AS (
    SELECT risk_score AS threshold, sum(sum(label)) OVER downward::BIGINT AS tp,
           sum(sum(1 - label)) OVER downward::BIGINT AS fp
    FROM current_order_scores WHERE label IN (0, 1)
    GROUP BY risk_score
    WINDOW downward AS (ORDER BY risk_score DESC)
)
SELECT row_number() OVER (ORDER BY threshold DESC) AS point_no, *,
       tp / nullif(max(tp) OVER (), 0) AS true_positive_rate,
       fp / nullif(max(fp) OVER (), 0) AS false_positive_rate, tp / (tp + fp) AS "precision"
FROM points
