"""Batch scoring jobs. Each is idempotent, so it can safely be rerun on the same output directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.catalog import job
from latewatch.classifiers.base import Classifier
from latewatch.features import ORDER_SCHEMA, Record
from latewatch.functions import utc
from latewatch.operators.audit import is_prediction_event
from latewatch.operators.deployments import HEALTHY, environment
from latewatch.operators.orders import find_invalid_orders
from latewatch.operators.requests import (
    identify_and_validate_requests,
    deduplicate_requests,
)
from latewatch.operators.sampling import CANARY_FRACTION
from latewatch.operators.scoring import (
    PREDICTION_FIELDS,
    answer_requests,
    score_with_canary,
    enforce_response_rules,
    score_orders,
)
from latewatch.sources.model_store import resolve_serving_model
from latewatch.sources.outputs import (
    PREDICTION_COLUMNS,
    ScoringOutputs,
    order_quarantine,
)
from latewatch.sources.scratch import materialize, create_scratch_dir
from latewatch.sources.sinks import OutputTable, side_by_side
from latewatch.sources.tables import Tables

_ORDER_PREDICTION_COLUMNS = f"order_id bigint, vendor_id bigint, {PREDICTION_COLUMNS}"


def run_scoring(
    requests: DataFrame,
    model: Classifier,
    output_dir: str,
    schema: Record = ORDER_SCHEMA,
) -> ScoringOutputs:
    """Process each raw request once, writing either a validated prediction and audit line or the failure reason."""
    outputs = ScoringOutputs(requests.sparkSession, output_dir)
    outputs.write_all(
        materialize(
            deduplicate_requests(answer_requests(requests, [model], record=schema))
        )
    )
    return outputs


@job
def score_requests(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Run the scoring job and return each request's outcome, read back from the output tables."""
    tables = Tables(spark, data_dir)
    model = resolve_serving_model(spark, model_path, tables.registry)
    outputs = run_scoring(tables.requests, model, create_scratch_dir(spark, "scoring"))
    n_errors = F.coalesce(F.array_size("errors"), F.lit(0)).alias("n_errors")
    return outputs.outcomes().select(
        "intake_id",
        "request_id",
        "id_generated",
        "outcome",
        n_errors,
        *PREDICTION_FIELDS,
    )


def get_scorer_status(outputs: ScoringOutputs, model: Classifier) -> DataFrame:
    """Return a one-row health report for a scorer running `model`, from its audit log and the ENVIRONMENT variable."""
    return (
        outputs.audit_log.read()
        .filter(is_prediction_event())
        .agg(
            F.lit(HEALTHY).alias("status"),
            F.lit(model.version).alias("model_version"),
            F.lit(environment()).alias("environment"),
            F.max("timestamp").alias("last_prediction_at"),
            F.count("*").alias("n_predictions"),
        )
    )


@job
def scoring_status(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Smoke-test the scoring job by running it on all requests and returning its health report."""
    tables = Tables(spark, data_dir)
    model = resolve_serving_model(spark, model_path, tables.registry)
    return get_scorer_status(
        run_scoring(tables.requests, model, create_scratch_dir(spark, "scoring")), model
    )


@job
def audit_log_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the audit log for a scoring run and read it back as one row per line."""
    tables = Tables(spark, data_dir)
    responses_df = answer_requests(tables.requests, [tables.model()])
    audit_df = responses_df.select(
        "intake_id", "request_id", "received_at", *PREDICTION_FIELDS
    )
    outputs = ScoringOutputs(spark, create_scratch_dir(spark, "audit-log"))
    outputs.write_audit_log(audit_df.distinct())
    return outputs.audit_lines().select(
        "intake_id",
        utc.day("timestamp").alias("log_date"),
        F.col("timestamp").alias("logged_at"),
        "message",
        "input_schema",
        "model_version",
        "prediction.delay_risk",
        "prediction.risk_score",
        "log_line",
    )


def run_canary_scoring(
    requests: DataFrame,
    stable: Classifier,
    canary: Classifier,
    output_dir: str,
    share: float = CANARY_FRACTION,
    schema: Record = ORDER_SCHEMA,
) -> ScoringOutputs:
    """Like `run_scoring`, but route `share` of the requests to `canary`. The outputs record each request's `arm`."""
    responses_df = deduplicate_requests(
        score_with_canary(
            identify_and_validate_requests(requests, schema),
            stable,
            canary,
            share,
            schema,
        )
    )
    outputs = ScoringOutputs(requests.sparkSession, output_dir, "arm string")
    outputs.write_all(materialize(responses_df))
    return outputs


@job
def canary_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predictions from a run that routes 10% of requests to the candidate model."""
    tables = Tables(spark, data_dir)
    current, candidate = tables.current_and_candidate().values()
    outputs = run_canary_scoring(
        tables.requests, current, candidate, create_scratch_dir(spark, "canary")
    )
    return outputs.predictions.read().select(
        "intake_id", "arm", "model_version", "risk_score", "delay_risk"
    )


def publish_order_scores(
    orders: DataFrame, model: Classifier, output_dir: str, schema: Record = ORDER_SCHEMA
) -> DataFrame:
    """Score a typed order table, write the `predictions` and `quarantine` tables, and return all published predictions.

    Both tables are partitioned by model version, and a run overwrites only its own version's partition.
    """
    spark = orders.sparkSession
    predictions_df = enforce_response_rules(score_orders(orders, model, schema))
    predictions_table = OutputTable(
        spark,
        f"{output_dir}/predictions",
        _ORDER_PREDICTION_COLUMNS,
        partition="model_version",
    )
    quarantine_table = order_quarantine(spark, f"{output_dir}/quarantine")
    side_by_side(
        spark,
        lambda: predictions_table.replace_partition(model.version, predictions_df),
        lambda: quarantine_table.replace_partition(
            model.version, find_invalid_orders(orders, schema)
        ),
    )
    # An empty partition value is read back as null. Predictions never have a null version, so restore the empty string.
    return predictions_table.read().fillna({"model_version": ""})


@job
def score_order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the current model's prediction for every valid order in the order history."""
    tables = Tables(spark, data_dir)
    return publish_order_scores(
        tables.orders, tables.model(), create_scratch_dir(spark, "order-scores")
    )
