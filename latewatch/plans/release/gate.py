"""Release gate: a new model may serve only if it produces no invalid predictions on real requests."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.catalog import job
from latewatch.classifiers.base import Classifier
from latewatch.classifiers.formulas import SqlModel
from latewatch.features import FEATURE_NAMES
from latewatch.model import Model
from latewatch.operators.frames import from_records
from latewatch.operators.requests import (
    identify_and_validate_requests,
    deduplicate_requests,
)
from latewatch.operators.scoring import (
    score_validated_requests,
    predict,
    with_timed_scores,
    mask_invalid_predictions,
)
from latewatch.sources.outputs import ScoringOutputs, repartition_by_day
from latewatch.sources.scratch import cached, create_scratch_dir, working_table
from latewatch.sources.sinks import side_by_side
from latewatch.sources.tables import Tables

# Feature values of the order used to smoke-test every release, in FEATURE_NAMES order.
SMOKE_TEST_ORDER = (250, 12.0, 0.82, 8.0, 0.15, 4.0)

# Each pass caches one score per request and release. This limit keeps cached rows about as wide as a validated response.
MOST_RELEASES_PER_PASS = 8

_EXCLUDED_COLUMNS = (*FEATURE_NAMES, "vendor_id", "payload", "errors")
_CHECK_RESULT_COLUMNS = """
    released_at timestamp, model_version string, n_withheld bigint, first_withheld_id bigint, n_delivered bigint,
    mean_score double, n_audited bigint, smoke_score double"""


def get_release_outputs(
    spark: SparkSession, output_dir: str, released_at: datetime
) -> ScoringOutputs:
    """Return the output tables for a release's predictions, audit log and withheld requests.

    The audit log is compressed because every release logs all requests again.
    """
    release_dir = f"{output_dir}/releases/{released_at:%Y%m%dT%H%M%S}"
    return ScoringOutputs(
        spark, release_dir, comes_gathered=True, audit_compression="gzip"
    )


def _group_releases_for_scoring(
    releases: Mapping[datetime, Classifier],
) -> list[dict[datetime, Classifier]]:
    """Group releases into scoring batches. Only boosted trees are known to be small, so other models run individually."""
    tree_releases = [
        (released_at, model)
        for released_at, model in releases.items()
        if isinstance(model, Model)
    ]
    tree_batches = [
        dict(tree_releases[i : i + MOST_RELEASES_PER_PASS])
        for i in range(0, len(tree_releases), MOST_RELEASES_PER_PASS)
    ]
    return tree_batches + [
        {released_at: model}
        for released_at, model in releases.items()
        if not isinstance(model, Model)
    ]


def _write_release_predictions(
    scored: DataFrame, score: str, version: str, outputs: ScoringOutputs
) -> None:
    """Validate and write a release's predictions, derived from the column named by `score`."""
    responses_df = score_validated_requests(
        scored, [SqlModel(score).with_metadata(version=version, features=[score])]
    )
    writers = outputs.write_predictions, outputs.write_audit_log, outputs.write_withheld
    side_by_side(
        scored.sparkSession, *(partial(writer, responses_df) for writer in writers)
    )


def _score_releases(
    valid_df: DataFrame, releases: Mapping[datetime, Classifier], output_dir: str
) -> None:
    """Score the requests with all `releases` in a single pass and write each release's outputs."""
    models = {
        f"_release_{index}": model for index, model in enumerate(releases.values())
    }
    with cached(
        with_timed_scores(valid_df, models).drop(*_EXCLUDED_COLUMNS)
    ) as scored_df:
        for released_at, (score_col, model) in zip(releases, models.items()):
            _write_release_predictions(
                scored_df,
                score_col,
                model.version,
                get_release_outputs(valid_df.sparkSession, output_dir, released_at),
            )


def _collect_check_results(
    spark: SparkSession, model: Classifier, outputs: ScoringOutputs
) -> list[DataFrame]:
    """Return single-row DataFrames with a release's smoke test score and output statistics."""
    smoke_test_df = (
        spark.range(0, 1, numPartitions=1)
        .select(*map(F.lit, SMOKE_TEST_ORDER))
        .toDF(*FEATURE_NAMES)
    )
    return [
        mask_invalid_predictions(predict(smoke_test_df, model)).select(
            F.col("risk_score").alias("smoke_score")
        ),
        outputs.withheld.read().agg(
            F.count("*").alias("n_withheld"),
            F.min("intake_id").alias("first_withheld_id"),
        ),
        outputs.predictions.read().agg(
            F.count("*").alias("n_delivered"), F.avg("risk_score").alias("mean_score")
        ),
        outputs.audit_log.read().agg(F.count("*").alias("n_audited")),
    ]


def gate_releases(
    requests: DataFrame, releases: Mapping[datetime, Classifier], output_dir: str
) -> DataFrame:
    """Score all requests with each release. A release passes if nothing is withheld and its smoke test succeeds.

    Validation, repartitioning by day and quarantining of rejected requests run once for all releases. This avoids
    a shuffle per release and lets several releases share one scan of the requests. Reruns are idempotent.
    """
    spark = requests.sparkSession
    validated_df = working_table(
        repartition_by_day(
            deduplicate_requests(identify_and_validate_requests(requests))
        )
    )
    shared_outputs = ScoringOutputs(spark, output_dir, comes_gathered=True)
    check_results = [from_records(spark, [], _CHECK_RESULT_COLUMNS)]
    shared_outputs.write_rejections(validated_df)
    for release_batch in _group_releases_for_scoring(releases):
        _score_releases(validated_df.filter("is_valid"), release_batch, output_dir)
    for released_at, model in releases.items():
        outputs = get_release_outputs(spark, output_dir, released_at)
        release_cols = {
            "released_at": F.lit(released_at),
            "model_version": F.lit(model.version),
        }
        check_results += [
            df.withColumns(release_cols)
            for df in _collect_check_results(spark, model, outputs)
        ]

    results_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), check_results
    )
    report_df = results_df.groupBy("released_at", "model_version").agg(
        F.lit(shared_outputs.quarantine.read().count())
        .cast("bigint")
        .alias("n_rejected"),
        *(F.max(name).alias(name) for name in results_df.columns[2:]),
    )
    return report_df.withColumn(
        "passed", F.col("smoke_score").isNotNull() & (F.col("n_withheld") == 0)
    )


@job
def release_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each release may serve, after scoring all requests and validating every prediction."""
    tables = Tables(spark, data_dir)
    return gate_releases(
        tables.requests, tables.releases(), create_scratch_dir(spark, "release-gate")
    )
