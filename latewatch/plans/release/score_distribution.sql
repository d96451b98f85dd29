WITH histograms AS (
    SELECT model_version, bin::INTEGER AS score_bin,
           count(*) FILTER (least(floor(10 * risk_score), 9) = bin) AS n_predictions,
           n_predictions / count(*) AS share
    FROM logged_predictions, range(10) AS bins (bin)
    WHERE model_version IS NOT NULL
    GROUP BY model_version, bin
)
SELECT h.*, b.model_version AS baseline_version, b.share AS baseline_share, h.share - b.share AS share_diff
FROM histograms AS h JOIN histograms AS b USING (score_bin)
WHERE b.model_version = (SELECT model_version FROM histograms GROUP BY 1 ORDER BY sum(n_predictions) DESC, 1 LIMIT 1)
