"""Reprocess quarantined requests by applying known corrections to their payload keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.catalog import job
from latewatch.classifiers.base import Classifier
from latewatch.features import ORDER_SCHEMA, KeyFixes, Record
from latewatch.operators.requests import validate_requests
from latewatch.operators.scoring import score_validated_requests
from latewatch.plans.intake.loading import quarantine_requests
from latewatch.sources.outputs import ScoringOutputs
from latewatch.sources.scratch import materialize, create_scratch_dir
from latewatch.sources.tables import Tables

# Known integration errors: one legacy feature name and two extra keys that are not in the schema.
KNOWN_FIXES = KeyFixes(
    renamed=(("lead_time", "lead_time_days"),), dropped=("plant_code", "currency")
)


def replay_quarantine(
    outputs: ScoringOutputs,
    model: Classifier,
    fixes: KeyFixes,
    record: Record = ORDER_SCHEMA,
) -> int:
    """Revalidate quarantined requests with `fixes` applied and return the number recovered.

    Requests that now pass are scored normally under their original id. The rest stay in quarantine with their
    original payload and remaining errors. Payloads are never modified, so `fixes` must include every correction.

    Results are written first, and only changed date partitions are overwritten. The replay is therefore
    idempotent and safe to retry after a failure at any point.
    """
    model.require_features(record.names)
    quarantined = outputs.quarantine.read().withColumnRenamed(
        "errors", "_earlier_errors"
    )
    replayed = materialize(
        score_validated_requests(
            validate_requests(quarantined, record, fixes), [model]
        ).drop(*record.names)
    )
    changed = replayed.filter(F.col("errors") != F.col("_earlier_errors"))
    n_recovered_by_date = dict(
        changed.groupBy("received_date").agg(F.count_if("is_valid")).collect()
    )
    if any(n_recovered_by_date.values()):
        outputs.write_all(replayed.filter("is_valid"))
    still_invalid = replayed.filter(
        ~F.col("is_valid") & F.col("received_date").isin(list(n_recovered_by_date))
    )
    outputs.quarantine.rewrite_days(n_recovered_by_date, still_invalid)
    return sum(n_recovered_by_date.values())


@job
def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay rejected requests with the known fixes and return each one's score or remaining invalid inputs."""
    tables = Tables(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "recovery")
    model = tables.model()
    outputs = ScoringOutputs(spark, scratch_dir)
    quarantine_requests(tables.requests, scratch_dir)
    replay_quarantine(outputs, model, KNOWN_FIXES)
    field_errors = F.coalesce(
        F.filter("errors", lambda error: error["field"].isNotNull()), F.array()
    )
    outcomes = outputs.outcomes().replace(
        {"scored": "recovered", "rejected": "quarantined"}, subset="outcome"
    )
    return outcomes.select(
        "intake_id",
        "outcome",
        "delay_risk",
        "risk_score",
        field_errors["field"].alias("error_fields"),
        F.transform(
            field_errors, lambda error: F.coalesce(error["input"], F.lit(""))
        ).alias("error_inputs"),
    )
