"""Tests that approximate jobs stay within tolerance of the exact result."""

import math

import numpy as np
import pandas as pd
import pytest

from latewatch.features import FEATURE_NAMES
from latewatch.plans.evaluation.explanations import permutation_importance
from latewatch.plans.evaluation.quality import auc_gain_interval, roc_auc_approx
from latewatch.plans.service.rollups import (
    audit_rollup_approx,
    roll_up,
    write_daily_summaries,
)
from latewatch.streaming.monitors import service_levels_stream
from tests.support import run_query, pairwise_auc, reference_margins


def assert_near_quantile(estimate, values, quantile, rank_error):
    if values is None or not len(values):
        assert pd.isna(estimate)
        return
    values, n = np.sort(values), len(values)
    low = math.floor((quantile - rank_error) * n)
    high = math.ceil((quantile + rank_error) * n) + 1
    assert values[max(low, 1) - 1] <= estimate <= values[min(high, n) - 1]


def test_weekly_auc_bounds_are_tight_and_contain_exact_value(spark, awkward_dir):
    scores = run_query(
        awkward_dir,
        """SELECT artifact_path, date_trunc('week', ordered_at)::DATE AS week_start, label, risk_score FROM order_scores
           WHERE label IN (0, 1) AND artifact_path IN ('model/current', 'model/candidate')""",
    )
    rows_by_key = {
        (row.artifact_path, row.week_start): row
        for row in roc_auc_approx(spark, awkward_dir).collect()
    }
    for key, week in scores.groupby(["artifact_path", "week_start"]):
        row, exact_auc = rows_by_key.pop(key), pairwise_auc(week.risk_score, week.label)
        assert (row.n_orders, row.n_late) == (len(week), week.label.sum())
        if exact_auc is None:
            assert (row.auc_low, row.auc_estimate, row.auc_high) == (None, None, None)
        else:
            assert row.auc_low - 1e-9 <= exact_auc <= row.auc_high + 1e-9
            assert row.auc_high - row.auc_low <= 0.002 + 1 / min(
                row.n_late, row.n_orders - row.n_late
            )
    assert not rows_by_key


def test_auc_gain_interval_matches_paired_bootstrap(spark, awkward_dir, models):
    orders = run_query(awkward_dir, "SELECT * FROM labelled_orders")
    (current, candidate), labels = (
        reference_margins(model, orders) for model in models
    ), orders.label.to_numpy()
    resamples = np.random.default_rng(0).integers(len(labels), size=(600, len(labels)))
    gains = [
        pairwise_auc(candidate[i], labels[i]) - pairwise_auc(current[i], labels[i])
        for i in resamples
    ]
    low, high = np.quantile(gains, [0.025, 0.975])
    row = auc_gain_interval(spark, awkward_dir).first()
    assert row[:3] == pytest.approx(
        (len(labels), pairwise_auc(current, labels), pairwise_auc(candidate, labels)),
        abs=1e-12,
    )
    assert (row.gain_low, row.gain_high) == pytest.approx(
        (low, high), abs=(high - low) / 10
    )


def test_permutation_importance_matches_numpy_reference(spark, awkward_dir, models):
    orders = run_query(awkward_dir, "SELECT * FROM labelled_orders")
    rng = np.random.default_rng(0)
    rows = permutation_importance(spark, awkward_dir).collect()
    assert [row.feature_name for row in rows] == list(FEATURE_NAMES)
    for row in rows:
        permutations = (
            orders.assign(
                **{row.feature_name: rng.permutation(orders[row.feature_name])}
            )
            for _ in range(5)
        )
        expected = np.mean(
            [
                pairwise_auc(reference_margins(models[0], permuted), orders.label)
                for permuted in permutations
            ]
        )
        assert row.base_auc == pytest.approx(
            pairwise_auc(reference_margins(models[0], orders), orders.label)
        )
        assert row.shuffled_auc == pytest.approx(expected, abs=0.04)
    assert max(rows, key=lambda row: row.importance).feature_name == "order_qty"


def test_rollups_include_weekly_and_all_time_totals(spark, awkward_dir):
    expected = run_query(
        awkward_dir,
        """SELECT model_version, date_trunc('week', logged_at)::DATE AS week_start, count(*) AS n,
                  count(DISTINCT request_id) AS n_ids,
                  list(latency_ms) FILTER (isfinite(latency_ms) AND latency_ms >= 0) AS ms
           FROM prediction_events WHERE model_version IS NOT NULL GROUP BY model_version, ROLLUP (week_start)""",
    )
    actual = audit_rollup_approx(spark, awkward_dir).toPandas()
    for row in actual.merge(expected, how="outer", validate="1:1").itertuples():
        assert (row.n_events, row.n_request_ids) == (
            row.n,
            pytest.approx(row.n_ids, rel=0.01),
        )
        assert_near_quantile(row.p50_ms, row.ms, 0.5, 0.005)
        assert_near_quantile(row.p99_ms, row.ms, 0.99, 0.005)


def test_daily_summaries_stay_small_and_accurate_at_scale(spark, tmp_path):
    events_df = spark.range(1_000_000).selectExpr(
        "id as event_id",
        "'PredictRequest' as input_schema",
        "'v' as model_version",
        "timestamp_seconds(id / 5) as logged_at",
        "string(pmod(id, 300000)) as request_id",
        "double(id) as latency_ms",
    )
    summaries_df = write_daily_summaries(events_df, str(tmp_path)).read()
    assert all(
        len(row.request_ids) + len(row.latencies) < 150_000
        for row in summaries_df.collect()
    )
    overall = roll_up(summaries_df).where("week_start is null").first()
    assert overall.n_request_ids == pytest.approx(300_000, rel=0.02)
    assert (overall.p50_ms, overall.p99_ms) == pytest.approx(
        (500_000, 990_000), abs=5_000
    )


def test_streaming_service_levels_have_exact_counts_and_approximate_percentiles(
    spark, awkward_dir
):
    expected = run_query(
        awkward_dir,
        """SELECT date_trunc('hour', started_at) AS hour_start, revision, count(*) AS n,
                  count(*) FILTER (http_status >= 400) AS bad,
                  list(total_ms) FILTER (isfinite(total_ms) AND total_ms >= 0) AS ms
           FROM calls WHERE endpoint = '/predict' GROUP BY ALL""",
    )
    actual = service_levels_stream(spark, awkward_dir).toArrow().to_pandas()
    actual["hour_start"] = actual.hour_start.dt.tz_convert(None)
    for row in actual.merge(expected, how="outer", validate="1:1").itertuples():
        assert (row.n_calls, row.n_errors, row.error_rate) == (
            row.n,
            row.bad,
            row.bad / row.n,
        )
        assert_near_quantile(row.p50_ms, row.ms, 0.5, 0.01)
        assert_near_quantile(row.p95_ms, row.ms, 0.95, 0.01)
