"""Logistic regression as an interpretable baseline for the tree models, and for calibrating their scores."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.catalog import job
from latewatch.classifiers.base import BrokenModelError
from latewatch.classifiers.formulas import LogisticModel, clip_feature
from latewatch.features import FEATURE_NAMES
from latewatch.functions import trees
from latewatch.functions.risk import log_loss
from latewatch.model import Model
from latewatch.operators.frames import from_records
from latewatch.operators.logistic import LogisticFit, fit_logistic
from latewatch.operators.orders import select_training_rows
from latewatch.sources.model_store import filter_servable
from latewatch.sources.scratch import working_table
from latewatch.sources.tables import Tables

# The highest plausible value of each feature that has no upper bound.
PLAUSIBLE_MAXIMA = {
    "order_qty": 4999,
    "lead_time_days": 60,
    "days_until_due": 45,
    "inventory_buffer_days": 30,
}

_FORMULA_COLUMNS = "term string, weight double, n_orders bigint, log_loss double"
_CALIBRATION_COLUMNS = """
    artifact_path string, n_orders bigint, slope double, intercept double,
    log_loss_before double, log_loss_after double"""


def _fit_clipped(
    rows: DataFrame, features: Sequence[str], ceilings: Mapping[str, float]
) -> LogisticFit:
    clipped_features = (clip_feature(name, ceilings).alias(name) for name in features)
    training = working_table(
        rows.select("label", F.lit(0).alias("group_no"), *clipped_features)
    )
    return fit_logistic(training, features).get(0, LogisticFit(n_rows=0))


def fit_formula_model(
    rows: DataFrame,
    features: Sequence[str] = FEATURE_NAMES,
    ceilings: Mapping[str, float] = PLAUSIBLE_MAXIMA,
) -> LogisticModel:
    """Fit a logistic model on deduplicated, labelled orders. It applies the same clipping in training and serving."""
    fit = _fit_clipped(rows, features, ceilings)
    if fit.weights is None:
        raise BrokenModelError(
            f"no single set of finite weights fits these {fit.n_rows} orders best"
        )
    return LogisticModel(fit.weights[0], fit.weights[1:], ceilings).with_metadata(
        features=list(features)
    )


def fit_formula_weights(orders: DataFrame) -> DataFrame:
    """Return one weight per term, in unscaled feature units. Outliers are clipped so that they don't dominate the fit."""
    fit = _fit_clipped(select_training_rows(orders), FEATURE_NAMES, PLAUSIBLE_MAXIMA)
    terms = (
        {
            "term": term,
            "weight": fit.weights and fit.weights[i],
            "n_orders": fit.n_rows,
            "log_loss": fit.log_loss,
        }
        for i, term in enumerate(["intercept", *FEATURE_NAMES])
    )
    return from_records(orders.sparkSession, terms, _FORMULA_COLUMNS)


@job
def fit_risk_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the intercept and weights of the linear risk formula to the observed outcomes."""
    return fit_formula_weights(Tables(spark, data_dir).orders)


def fit_score_calibration(orders: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Fit Platt scaling per model: the `slope` on its margin and the `odds_factor` that minimize log loss."""
    margins = F.array(*map(trees.margin, models.values())).alias("margins")
    scored = working_table(select_training_rows(orders).select("label", margins))
    rows = scored.select("label", F.posexplode("margins").alias("group_no", "margin"))
    losses_before = dict(
        rows.groupBy("group_no")
        .agg(F.avg(log_loss(F.col("margin"), F.col("label"))))
        .collect()
    )
    results = (
        {
            "artifact_path": list(models)[model_no],
            "n_orders": fit.n_rows,
            "slope": fit.weights and fit.weights[1],
            "intercept": fit.weights and fit.weights[0],
            "log_loss_before": losses_before[model_no],
            "log_loss_after": fit.log_loss,
        }
        for model_no, fit in fit_logistic(rows, ["margin"]).items()
    )
    calibrations = from_records(orders.sparkSession, results, _CALIBRATION_COLUMNS)
    odds_factor = F.exp("intercept").alias("odds_factor")
    return calibrations.select(
        "artifact_path",
        "n_orders",
        "slope",
        odds_factor,
        "log_loss_before",
        "log_loss_after",
    )


@job
def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit calibration parameters that align each servable model's scores with the observed delay rates."""
    tables = Tables(spark, data_dir)
    return fit_score_calibration(tables.orders, filter_servable(tables.all_models()))
