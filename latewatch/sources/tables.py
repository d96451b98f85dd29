"""Input tables, each stored as a Parquet file or directory named `<table>.parquet` under one data directory.

Orders, requests, calls, events and log lines are delivered at least once. They can contain exact
duplicate rows, so every job deduplicates by ID.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from latewatch.model import CANDIDATE_MODEL, CURRENT_MODEL, Model
from latewatch.operators.frames import collect_config_table
from latewatch.sources.model_store import load_registered_models

_MODEL_COLUMNS = """
    metadata struct<version string, trained_at timestamp, features array<string>, f1_score double, auc double>,
    base_margin double, learning_rate double,
    nodes array<struct<tree_no int, node_no int, feature_no int, threshold double,
                       left_no int, right_no int, node_value double>>"""

SCHEMAS = {
    "scoring_requests": """
        intake_id bigint, request_id string, received_at timestamp, source_system string,
        order_id bigint, vendor_id bigint, payload string""",
    "request_handling": "intake_id bigint, landed_at timestamp, stable_ms double, canary_ms double",
    "gateway_calls": """
        call_id bigint, request_id string, started_at timestamp, endpoint string, revision string,
        source_system string, order_id bigint, http_status int, total_ms double""",
    "audit_events": """
        event_id bigint, logged_at timestamp, collected_at timestamp, revision string, instance_id string,
        log_level string, logger string, message string, request_id string, model_version string,
        input_schema string,
        prediction struct<delay_risk int, risk_score double, confidence double, model_version string, status string>,
        latency_ms double""",
    "log_lines": "event_id bigint, collected_at timestamp, revision string, instance_id string, raw_line string",
    "score_disputes": "dispute_id bigint, opened_at timestamp, request_id string, order_id bigint, remark string",
    "model_artifacts": f"artifact_path string, {_MODEL_COLUMNS}",
    "model_releases": f"released_at timestamp, {_MODEL_COLUMNS}",
    "service_revisions": """
        revision string, commit_sha string, deployed_at timestamp, artifact_path string,
        version_override string, environment string, runtime_tag string""",
    "traffic_changes": "effective_at timestamp, stable_revision string, canary_revision string, canary_percent int",
}

TABLE_NAMES = ("order_history", *SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def repartition_for_parsing(requests: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits across all cores, since parsing costs far more than a shuffle.

    Large tables already have enough splits and are returned unchanged.
    """
    n_cores = requests.sparkSession.sparkContext.defaultParallelism
    return (
        requests.repartition(n_cores)
        if 2 * requests.rdd.getNumPartitions() <= n_cores
        else requests
    )


def scan_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the Parquet files at `path` as the table `name`, without deduplicating or cleaning the rows.

    The schema of `order_history` is inferred from its files. An explicit schema would fill a missing
    feature column with nulls, when the job should fail and report that column.
    """
    return (
        spark.read if name == "order_history" else spark.read.schema(SCHEMAS[name])
    ).parquet(path)


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read a table with `scan_table`, repartitioning `scoring_requests` across all cores if needed."""
    df = scan_table(spark, name, path)
    return repartition_for_parsing(df) if name == "scoring_requests" else df


@dataclass(frozen=True)
class Tables:
    """Accessors for the standard tables and registered models in a data directory."""

    spark: SparkSession
    data_dir: str

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, name, table_path(self.data_dir, name))

    def scan(self, name: str) -> DataFrame:
        return scan_table(self.spark, name, table_path(self.data_dir, name))

    @property
    def orders(self) -> DataFrame:
        return self.read("order_history")

    @property
    def requests(self) -> DataFrame:
        return self.read("scoring_requests")

    @property
    def calls(self) -> DataFrame:
        return self.read("gateway_calls")

    @property
    def events(self) -> DataFrame:
        return self.read("audit_events")

    @property
    def log_lines(self) -> DataFrame:
        return self.read("log_lines")

    @property
    def disputes(self) -> DataFrame:
        return self.read("score_disputes")

    @property
    def registry(self) -> DataFrame:
        return self.read("model_artifacts")

    @property
    def revisions(self) -> DataFrame:
        return self.read("service_revisions")

    @property
    def traffic_changes(self) -> DataFrame:
        return self.read("traffic_changes")

    def model(self, path: str = CURRENT_MODEL) -> Model:
        return load_registered_models(self.registry, [path])[path]

    def current_and_candidate(self) -> dict[str, Model]:
        return load_registered_models(self.registry, [CURRENT_MODEL, CANDIDATE_MODEL])

    def all_models(self) -> dict[str, Model]:
        return load_registered_models(self.registry)

    def releases(self) -> dict[datetime, Model]:
        """Return the models submitted for release, keyed by release time, oldest first."""
        records = sorted(
            collect_config_table(self.read("model_releases")),
            key=lambda record: record["released_at"],
        )
        return {record["released_at"]: Model.from_record(record) for record in records}
