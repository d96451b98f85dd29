"""Onboard a custom record type: validation, training and scoring from a single schema definition."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from latewatch.features import Record
from latewatch.operators.boosting import DEFAULT_BOOSTING_PARAMS
from latewatch.operators.orders import find_invalid_orders
from latewatch.plans.scoring.jobs import run_scoring
from latewatch.plans.training.jobs import FIRST_VERSION, Learner, run_training
from latewatch.sources.model_store import load_model
from latewatch.sources.outputs import ScoringOutputs, order_quarantine
from latewatch.sources.sinks import OutputTable


class OnboardingResult(NamedTuple):
    """The training `summary`, the quarantined orders with their reasons (`set_aside`), and the scoring `outputs`."""

    summary: DataFrame
    set_aside: OutputTable
    outputs: ScoringOutputs


def onboard_record(
    record_schema: Record,
    orders: DataFrame,
    requests: DataFrame,
    model_path: str,
    output_dir: str,
    version: str = FIRST_VERSION,
    learner: Learner = DEFAULT_BOOSTING_PARAMS,
) -> OnboardingResult:
    """Validate `orders` against `record_schema`, train on the valid ones, and score `requests` with the saved model.

    `orders` must have `order_id`, `vendor_id`, `label` and a numeric column per field; if any is missing, nothing is
    written. The quarantine table is written first, so it is available even if too few valid orders remain to train on.
    """
    spark = orders.sparkSession
    quarantine = order_quarantine(spark, f"{output_dir}/order_quarantine")
    quarantine.replace_partition(version, find_invalid_orders(orders, record_schema))
    summary = run_training(orders, model_path, version, learner, record_schema)
    return OnboardingResult(
        summary,
        quarantine,
        run_scoring(requests, load_model(spark, model_path), output_dir, record_schema),
    )
