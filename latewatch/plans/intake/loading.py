"""Load raw requests into a typed table and quarantine the invalid ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.catalog import job
from latewatch.features import FEATURES
from latewatch.functions import utc
from latewatch.operators.requests import identify_and_validate_requests
from latewatch.sources.outputs import ScoringOutputs
from latewatch.sources.request_files import read_request_files, write_request_files
from latewatch.sources.scratch import materialize, create_scratch_dir
from latewatch.sources.sinks import OutputTable, side_by_side
from latewatch.sources.tables import Tables

_ACCEPTED_COLUMNS = ", ".join(
    [
        "intake_id bigint, request_id string, received_at timestamp, source_system string, order_id bigint",
        *(f"{feature.name} {feature.data_type}" for feature in FEATURES),
        "received_date date",
    ]
)


def _caller_supplied_request_id() -> Column:
    return F.when(~F.col("id_generated"), F.col("request_id"))


def load_request_files(
    spark: SparkSession, request_dir: str, output_dir: str
) -> OutputTable:
    """Load a directory of JSON Lines files, adding valid requests to the `accepted` table and quarantining the rest."""
    validated = materialize(
        identify_and_validate_requests(
            read_request_files(spark, request_dir)
        ).distinct()
    )
    output_rows = validated.withColumns(
        {
            "request_id": _caller_supplied_request_id(),
            "received_date": utc.day("received_at"),
        }
    )
    accepted_table = OutputTable(
        spark, f"{output_dir}/accepted", _ACCEPTED_COLUMNS, "intake_id", "received_date"
    )
    side_by_side(
        spark,
        lambda: accepted_table.add(output_rows.filter("is_valid")),
        lambda: ScoringOutputs(spark, output_dir).write_rejections(validated),
    )
    return accepted_table


@job
def request_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip requests through JSON Lines files and return the valid ones with numeric features."""
    scratch_dir = create_scratch_dir(spark, "request-files")
    write_request_files(Tables(spark, data_dir).requests, f"{scratch_dir}/files")
    return (
        load_request_files(spark, f"{scratch_dir}/files", scratch_dir)
        .read()
        .drop("received_date")
    )


def quarantine_requests(requests: DataFrame, output_dir: str) -> OutputTable:
    """Add one record per rejected request to the `quarantine` table, with its payload and all validation errors."""
    outputs = ScoringOutputs(requests.sparkSession, output_dir)
    outputs.write_rejections(
        identify_and_validate_requests(requests).filter(~F.col("is_valid")).distinct()
    )
    return outputs.quarantine


def explode_quarantine_errors(quarantined: DataFrame) -> DataFrame:
    """Explode quarantine records into one row per validation error."""
    return quarantined.select(
        "*", F.posexplode("errors").alias("place", "error")
    ).select(
        "intake_id",
        (F.col("place") + 1).alias("error_no"),
        _caller_supplied_request_id().alias("request_id"),
        F.col("error.field").alias("field_name"),
        F.col("error.type").alias("error_type"),
    )


@job
def request_field_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all validation errors for each rejected request, so an integration can fix them all at once."""
    quarantine = quarantine_requests(
        Tables(spark, data_dir).requests, create_scratch_dir(spark, "field-errors")
    )
    return explode_quarantine_errors(quarantine.read())
