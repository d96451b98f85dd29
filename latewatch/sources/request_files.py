"""Read and write requests as JSON Lines files: one object per request, with the payload as a string field."""

from pyspark.sql import DataFrame, SparkSession

from latewatch.sources.sinks import JSON_OPTIONS
from latewatch.sources.tables import SCHEMAS, repartition_for_parsing


def write_request_files(requests: DataFrame, path: str) -> None:
    """Write the requests, unchanged, to a new directory."""
    requests.write.options(**JSON_OPTIONS).json(path)


def read_request_files(spark: SparkSession, path: str) -> DataFrame:
    return repartition_for_parsing(
        spark.read.options(**JSON_OPTIONS).json(path, SCHEMAS["scoring_requests"])
    )
