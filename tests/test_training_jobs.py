"""Tests for training jobs and experiments: split sizes, holdout metrics and saved artifacts."""

import math
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from latewatch.features import FEATURE_NAMES, MissingFeaturesError
from latewatch.operators import boosting, logistic
from latewatch.operators.boosting import BoostingParams
from latewatch.operators.logistic import fit_logistic
from latewatch.plans.training.experiments import (
    learning_curve,
    monthly_retrain_backtest,
    run_backtest,
    run_cross_validation,
    run_tuning,
)
from latewatch.plans.training.jobs import (
    run_retraining,
    run_training,
    train_on_synthetic_orders,
    train_publish_score,
)
from latewatch.plans.training.linear_fits import (
    PLAUSIBLE_MAXIMA,
    fit_risk_formula,
    recalibrate_scores,
)
from latewatch.sources.model_store import load_model, roll_back_model, save_model
from latewatch.sources.scratch import materialize
from latewatch.sources.tables import Tables
from tests.support import NOON, run_query, pairwise_auc, sigmoid, reference_margins


@pytest.fixture(scope="module")
def history(spark, medium_dir):
    return Tables(spark, medium_dir).orders


@pytest.fixture(scope="module")
def labelled(medium_dir):
    return run_query(
        medium_dir,
        "SELECT * FROM current_order_scores WHERE label IN (0, 1) ORDER BY ordered_at, order_id",
    )


def test_training_evaluates_on_holdout_and_saves_metrics(
    spark, medium_dir, history, labelled, tmp_path
):
    started_at = datetime.now(UTC)
    summary = run_training(history, str(tmp_path)).first()
    n = len(labelled)
    n_test = math.ceil(len(labelled) / 5)
    assert (summary.n_samples, summary.n_train, summary.n_test) == (
        n,
        n - n_test,
        n_test,
    )
    assert (
        summary.n_skipped
        == len(run_query(medium_dir, "SELECT order_id FROM all_orders")) - n
    )
    assert summary.auc > 0.89
    assert summary.f1_score == pytest.approx(
        2 / (1 / summary.precision + 1 / summary.recall)
    )
    metadata = load_model(spark, str(tmp_path)).metadata
    assert (metadata.version, metadata.features) == ("1.0.0", list(FEATURE_NAMES))
    assert (metadata.f1_score, metadata.auc) == (summary.f1_score, summary.auc)
    assert started_at <= metadata.trained_at <= datetime.now(UTC)


def test_training_raises_on_missing_feature_column(history, tmp_path):
    with pytest.raises(MissingFeaturesError, match="days_until_due"):
        run_training(history.drop("days_until_due"), str(tmp_path))


def test_training_on_synthetic_orders_meets_auc_threshold(spark, medium_dir):
    summary = train_on_synthetic_orders(spark, medium_dir).first()
    assert summary.n_test == math.ceil(summary.n_samples / 5)
    assert 0.75 < summary.positive_share < 0.81 and summary.auc > 0.87


def test_published_model_scores_correlate_with_stored_model(spark, medium_dir):
    stored_scores = run_query(
        medium_dir,
        "SELECT intake_id, risk_score AS stored_score FROM current_request_scores",
    )
    scores = (
        train_publish_score(spark, medium_dir)
        .toPandas()
        .merge(stored_scores, how="outer", validate="1:1")
    )
    assert scores.notna().all(axis=None) and set(scores.model_version) == {"1.0.0"}
    assert scores.risk_score.corr(scores.stored_score) > 0.95


def test_cross_validation_balances_folds_and_reports_per_fold_auc(
    spark, history, labelled, tmp_path
):
    scores = run_cross_validation(history, str(tmp_path)).toPandas()
    assert sorted(scores.order_id) == sorted(labelled.order_id)
    fold_sizes = scores.groupby(["label", "fold_no"]).size().unstack()
    assert (
        list(fold_sizes.columns) == [0, 1, 2, 3, 4]
        and (fold_sizes.max(axis=1) - fold_sizes.min(axis=1) <= 1).all()
    )
    auc_by_fold = {
        row.fold_no: row.auc
        for row in spark.read.parquet(f"{tmp_path}/fold_metrics").collect()
    }
    assert auc_by_fold == pytest.approx(
        {
            fold_no: pairwise_auc(fold.risk_score, fold.label)
            for fold_no, fold in scores.groupby("fold_no")
        }
    )
    assert min(auc_by_fold.values()) > 0.87


def test_cross_validation_cannot_predict_random_labels(spark, small_dir, tmp_path):
    orders = Tables(spark, small_dir).orders.withColumn(
        "label", (F.xxhash64("order_id") > 0).cast("int")
    )
    scores = run_cross_validation(
        orders, str(tmp_path), learner=BoostingParams(n_trees=20, max_depth=5)
    ).toPandas()
    assert pairwise_auc(scores.risk_score, scores.label) == pytest.approx(0.5, abs=0.08)


def test_tuning_saves_model_with_highest_auc(spark, history, tmp_path):
    rows = run_tuning(history, str(tmp_path)).collect()
    assert sorted((row.max_depth, row.n_trees) for row in rows) == [
        (d, n) for d in (2, 3, 4) for n in (25, 50, 100)
    ]
    (best,) = [row for row in rows if row.is_best]
    assert (
        best.auc == max(row.auc for row in rows) > 0.87
        and min(row.auc for row in rows) > 0.8
    )
    saved_model = load_model(spark, str(tmp_path))
    assert (
        len(saved_model.trees),
        saved_model.metadata.settings["max_depth"],
        saved_model.metadata.auc,
    ) == (
        best.n_trees,
        best.max_depth,
        best.auc,
    )


def test_backtest_trains_only_on_orders_closed_before_test_month(
    spark, medium_dir, labelled
):
    results = monthly_retrain_backtest(spark, medium_dir).toPandas()
    months = labelled.ordered_at.dt.to_period("M").dt.start_time
    assert sorted(results.month_start) == sorted(set(months.dropna().dt.date))[1:]
    for row in results.itertuples():
        start = np.datetime64(row.month_start)
        test_orders = labelled[months == start]
        assert (row.n_train, row.n_test) == (
            ((labelled.ordered_at < start) & (labelled.closed_at < start)).sum(),
            len(test_orders),
        )
        assert row.stored_auc == pytest.approx(
            pairwise_auc(test_orders.risk_score, test_orders.label)
        )
        assert row.retrained_auc > row.stored_auc - 0.05


def test_multi_year_backtest_returns_every_month_and_caps_models_per_pass(
    spark, history, models, monkeypatch
):
    model_counts = []
    original_sum_cells = boosting.sum_cells
    monkeypatch.setattr(
        boosting,
        "sum_cells",
        lambda *args: model_counts.append(len(args[2])) or original_sum_cells(*args),
    )
    ordered_at = F.timestamp_add(
        "month", (F.col("order_id") % 37).cast("int"), F.lit(NOON)
    )
    orders = history.withColumns({"ordered_at": ordered_at, "closed_at": ordered_at})
    rows = run_backtest(orders, models[0], BoostingParams(n_trees=2)).collect()
    assert (
        len({row.month_start for row in rows if row.retrained_auc > 0.6})
        == len(rows)
        == 36
    )
    assert max(model_counts) == boosting.MODELS_PER_PASS


def test_logistic_fit_raises_when_not_converged_within_max_passes(
    spark, medium_dir, monkeypatch
):
    monkeypatch.setattr(logistic, "_MOST_PASSES", 2)
    with pytest.raises(ArithmeticError, match="2 passes"):
        fit_risk_formula(spark, medium_dir)


def test_learning_curve_auc_improves_with_more_training_data(
    spark, medium_dir, labelled
):
    smallest, *_, largest = sorted(learning_curve(spark, medium_dir).collect())
    assert (largest.train_percent, largest.n_train + largest.n_test) == (
        100,
        len(labelled),
    )
    assert smallest.n_train < largest.n_train / 50 and smallest.auc < largest.auc - 0.02


@pytest.mark.parametrize(
    ("serving_trees", "challenger_trees", "promoted"), [(2, 30, True), (100, 2, False)]
)
def test_retraining_promotes_challenger_only_if_better(
    spark,
    history,
    labelled,
    models,
    tmp_path,
    serving_trees,
    challenger_trees,
    promoted,
):
    serving_path = f"{tmp_path}/serving"
    challenger_path = f"{tmp_path}/challenger"
    serving_model = models[0].first_trees(serving_trees)
    save_model(spark, serving_model, serving_path)
    (result,) = (
        run_retraining(
            history,
            serving_path,
            challenger_path,
            "next",
            BoostingParams(challenger_trees),
        )
        .toArrow()
        .to_pylist()
    )

    dated_orders = labelled.dropna(subset="ordered_at")
    holdout = dated_orders.tail(math.ceil(len(dated_orders) / 5))
    assert result == {
        "n_train": len(dated_orders) - len(holdout),
        "n_test": len(holdout),
        "holdout_from": holdout.ordered_at.min().tz_localize(UTC),
        "current_auc": pytest.approx(
            pairwise_auc(reference_margins(serving_model, holdout), holdout.label)
        ),
        "challenger_auc": pytest.approx(
            pairwise_auc(
                reference_margins(load_model(spark, challenger_path), holdout),
                holdout.label,
            )
        ),
        "promoted": promoted,
        "serving_version": "next" if promoted else serving_model.version,
    }
    assert (load_model(spark, serving_path) != serving_model) == promoted
    assert roll_back_model(spark, serving_path, serving_model.version) == serving_model


def test_risk_formula_fit_converges_to_zero_gradient(spark, awkward_dir):
    rows = {row.term: row for row in fit_risk_formula(spark, awkward_dir).collect()}
    orders = run_query(awkward_dir, "SELECT *, 1 AS intercept FROM labelled_orders")
    design_matrix = np.column_stack(
        [np.minimum(orders[term], PLAUSIBLE_MAXIMA.get(term, np.inf)) for term in rows]
    )
    margins = design_matrix @ [row.weight for row in rows.values()]
    labels = orders.label.to_numpy()
    assert list(rows) == ["intercept", *FEATURE_NAMES]
    np.testing.assert_allclose(
        (labels - sigmoid(margins)) @ design_matrix / design_matrix.sum(axis=0),
        0,
        atol=1e-11,
    )
    assert rows["intercept"].log_loss == pytest.approx(
        np.mean(np.logaddexp(0, margins) - labels * margins), rel=1e-11
    )


def test_recalibration_converges_to_zero_gradient(spark, small_dir):
    scores = run_query(
        small_dir,
        "SELECT artifact_path, label, risk_score FROM order_scores WHERE label IN (0, 1)",
    )
    rows = {
        row.artifact_path: row for row in recalibrate_scores(spark, small_dir).collect()
    }
    assert set(rows) == set(scores.artifact_path)
    for path, model_scores in scores.groupby("artifact_path"):
        row, margins = rows[path], np.log(
            model_scores.risk_score / (1 - model_scores.risk_score)
        )
        residuals = model_scores.label - sigmoid(
            row.slope * margins + math.log(row.odds_factor)
        )
        assert (residuals.mean(), (residuals * margins).mean()) == pytest.approx(
            (0, 0), abs=1e-10
        )
        assert (
            row.log_loss_after
            <= row.log_loss_before
            == pytest.approx(
                np.mean(np.logaddexp(0, margins) - model_scores.label * margins)
            )
        )


def test_logistic_fit_returns_no_weights_without_unique_finite_minimum(spark):
    groups = {
        "overlapping": [
            (0, 0, 0),
            (0, 0, 1),
            (1, 0, 0),
            (1, 0, 1),
            (1, 0, 1),
            (0, 1, 0),
            (0, 1, 1),
        ],
        "one label": [(0, 0, 1), (1, 0, 1), (0, 1, 1)],
        "constant term": [(0, 0.1, 0), (0, 0.1, 1), (1, 0.1, 0), (1, 0.1, 1)],
        "collinear terms": [(0, 0, 0), (0, 0, 1), (1, 3, 0), (1, 3, 1), (2, 6, 1)],
        "separable": [(0, 0, 0), (1, 5, 0), (2, 1, 1), (3, 4, 1)],
        "separable but for ties": [
            (0, 0, 0),
            (1, 0, 0),
            (1, 0, 1),
            (1, 1, 0),
            (1, 1, 1),
            (2, 1, 1),
        ],
    }
    records = [
        (group_no, float(a), float(b), label)
        for group_no, rows in enumerate(groups.values())
        for a, b, label in rows
    ]
    df = spark.createDataFrame(records, "group_no int, a double, b double, label int")
    fits = fit_logistic(materialize(df), ["a", "b"])
    assert fits[0].weights == pytest.approx((0, math.log(2), 0), abs=1e-9)
    assert [fits[group_no].weights for group_no in range(1, len(groups))] == [None] * 5
