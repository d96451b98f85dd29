"""The tables that scoring and log ingestion write, shared by the batch and streaming jobs."""

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.functions import utc
from latewatch.operators.audit import (
    AUDIT_LOGGER,
    HEALTH_MESSAGE,
    HEALTH_SCHEMA,
    PREDICTION_MESSAGE,
    PREDICTION_SCHEMA,
)
from latewatch.operators.frames import from_records
from latewatch.operators.joins import filter_by_keys
from latewatch.operators.log_lines import AUDIT, DIAGNOSTIC, UNREADABLE
from latewatch.operators.scoring import PREDICTION_FIELDS, is_delivered
from latewatch.sources.sinks import JSON_OPTIONS, OutputTable, side_by_side
from latewatch.sources.tables import SCHEMAS

PREDICTION_COLUMNS = (
    "delay_risk int, risk_score double, confidence double, model_version string"
)
FIELD_ERRORS_TYPE = (
    "array<struct<field string, type string, message string, input string>>"
)

_REQUEST_COLUMNS = """
    intake_id bigint, request_id string, id_generated boolean, received_at timestamp, received_date date,
    source_system string, order_id bigint"""
_REJECTION_COLUMNS = f"payload string, errors {FIELD_ERRORS_TYPE}"
_AUDIT_LINE_KEYS = f"""
    timestamp timestamp, level string, logger string, message string, request_id string, model_version string,
    input_schema string, prediction struct<{PREDICTION_COLUMNS}, status string>, latency_ms double,
    intake_id bigint, call_id bigint"""
_HEALTH_COLUMNS = """
    call_id bigint, request_id string, started_at timestamp, status string, model_version string, environment string,
    last_prediction_at timestamp, started_date date"""


def order_quarantine(spark: SparkSession, path: str) -> OutputTable:
    """Return the quarantine table for the output of `find_invalid_orders`, partitioned by model version."""
    errors_column = (
        "errors array<struct<field_name string, error_type string, bad_value double>>"
    )
    schema = f"order_id bigint, vendor_id bigint, {errors_column}, model_version string"
    return OutputTable(spark, path, schema, partition="model_version")


def _with_received_date(requests_df: DataFrame) -> DataFrame:
    return requests_df.withColumn("received_date", utc.day("received_at"))


def repartition_by_day(requests_df: DataFrame) -> DataFrame:
    """Repartition requests by received date to match `ScoringOutputs`. Skewed days are split across tasks."""
    return (
        _with_received_date(requests_df)
        .hint("rebalance", "received_date")
        .drop("received_date")
    )


def _to_audit_lines(
    calls_df: DataFrame,
    timestamp_col: str,
    message: str,
    input_schema: str,
    prediction: Column,
) -> DataFrame:
    """Build audit log lines in the online service's format. Keys with no input column are omitted from the JSON."""
    missing_columns = [
        name
        for name in ("intake_id", "call_id", "latency_ms")
        if name not in calls_df.columns
    ]
    return calls_df.withColumns(
        dict.fromkeys(missing_columns, F.lit(None).cast("bigint"))
    ).withColumns(
        {
            "timestamp": F.col(timestamp_col),
            "level": F.lit("INFO"),
            "logger": F.lit(AUDIT_LOGGER),
            "message": F.lit(message),
            "input_schema": F.lit(input_schema),
            "prediction": prediction,
            "latency_ms": F.round(F.col("latency_ms").cast("double"), 2),
            "log_date": utc.day(timestamp_col),
        }
    )


class ScoringOutputs:
    """The `predictions`, `quarantine`, `withheld`, `health_answers` and `audit_log` tables, partitioned by day.

    The request write methods expect the deduplicated output of `answer_requests`. `extra_columns` declares
    additional columns to store in the three request tables. Set `comes_gathered` if the input has already
    been through `repartition_by_day`, to avoid another shuffle on write. The audit log is uncompressed
    unless `audit_compression` specifies a codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *extra_columns: str,
        comes_gathered: bool = False,
        audit_compression: str | None = None,
    ) -> None:
        table = partial(
            OutputTable, spark, key="intake_id", comes_gathered=comes_gathered
        )

        def build_request_table(name: str, columns: str) -> OutputTable:
            schema = ", ".join([_REQUEST_COLUMNS, *extra_columns, columns])
            return table(f"{folder}/{name}", schema, partition="received_date")

        self.predictions = build_request_table("predictions", PREDICTION_COLUMNS)
        self.quarantine = build_request_table("quarantine", _REJECTION_COLUMNS)
        self.withheld = build_request_table("withheld", "broken_rules array<string>")
        self.health_answers = OutputTable(
            spark,
            f"{folder}/health_answers",
            _HEALTH_COLUMNS,
            "call_id",
            "started_date",
        )
        self.audit_log = table(
            f"{folder}/audit_log",
            f"{_AUDIT_LINE_KEYS}, log_date date",
            partition="log_date",
            file_format="json",
            compression=audit_compression,
        )
        self._audit_text = OutputTable(
            spark, self.audit_log.path, "value string", file_format="text"
        )

    def write_predictions(
        self, responses_df: DataFrame, batch_id: int | None = None
    ) -> None:
        self.predictions.add(
            _with_received_date(responses_df.filter(is_delivered())), batch_id
        )

    def write_rejections(
        self, responses_df: DataFrame, batch_id: int | None = None
    ) -> None:
        self.quarantine.add(
            _with_received_date(responses_df.filter(~F.col("is_valid"))), batch_id
        )

    def write_withheld(
        self, responses_df: DataFrame, batch_id: int | None = None
    ) -> None:
        """Write valid requests whose prediction failed validation, along with the violated rules."""
        self.withheld.add(
            _with_received_date(responses_df.filter(F.size("broken_rules") > 0)),
            batch_id,
        )

    def write_audit_log(
        self, responses_df: DataFrame, batch_id: int | None = None
    ) -> None:
        """Write one JSON line per delivered prediction. Feature values are never logged."""
        delivered_df = responses_df.filter(is_delivered())
        prediction = F.struct(*PREDICTION_FIELDS)
        lines_df = _to_audit_lines(
            delivered_df,
            "received_at",
            PREDICTION_MESSAGE,
            PREDICTION_SCHEMA,
            prediction,
        )
        self.audit_log.add(lines_df, batch_id)

    def write_health_answers(self, responses_df: DataFrame) -> None:
        """Write already deduplicated health check responses and append a line for each to the shared audit log."""
        self.health_answers.add(
            responses_df.withColumn("started_date", utc.day("started_at"))
        )
        lines_df = _to_audit_lines(
            responses_df,
            "started_at",
            HEALTH_MESSAGE,
            HEALTH_SCHEMA,
            F.struct("status"),
        )
        replace(self.audit_log, key="call_id").add(lines_df)

    def write_all(self, responses_df: DataFrame, batch_id: int | None = None) -> None:
        writers = (
            self.write_predictions,
            self.write_rejections,
            self.write_withheld,
            self.write_audit_log,
        )
        side_by_side(
            responses_df.sparkSession,
            *(partial(write, responses_df, batch_id) for write in writers),
        )

    def compact(self) -> None:
        tables = (
            self.predictions,
            self.quarantine,
            self.withheld,
            self.health_answers,
            self.audit_log,
        )
        side_by_side(self.audit_log.spark, *(table.compact for table in tables))

    def outcomes(self) -> DataFrame:
        """Return the union of the three request tables, with an `outcome` column identifying each row's source."""
        tables = {
            "scored": self.predictions,
            "rejected": self.quarantine,
            "withheld": self.withheld,
        }
        outcome_dfs = (
            table.read().withColumn("outcome", F.lit(outcome))
            for outcome, table in tables.items()
        )
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), outcome_dfs
        )

    def audit_lines(self) -> DataFrame:
        """Return the audit log with its JSON keys parsed into columns and the raw text in `log_line`."""
        parsed_json = F.from_json("value", _AUDIT_LINE_KEYS, JSON_OPTIONS)
        return self._audit_text.read().select(
            F.col("value").alias("log_line"), F.inline(F.array(parsed_json))
        )


class AuditStore:
    """The `events` table, partitioned by day, and `diagnostics` and `quarantine` for other log lines, by week.

    An event's `origin` is 'log_lines', or 'import' if it came from an existing audit table. Retention
    moves old events to `archive` and backs up those that must be retained to `held`.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        def build_log_line_table(name: str, *columns: str) -> OutputTable:
            schema = ", ".join([SCHEMAS["log_lines"], *columns, "collected_week date"])
            return OutputTable(
                spark, f"{folder}/{name}", schema, "event_id", "collected_week"
            )

        def build_event_table(name: str) -> OutputTable:
            schema = f"{SCHEMAS['audit_events']}, origin string, log_date date"
            return OutputTable(
                spark,
                f"{folder}/{name}",
                schema,
                "event_id",
                "log_date",
                searched_by="request_id",
            )

        # A redelivered line can differ from the stored event and may even fall in a different date partition.
        self.events = replace(build_event_table("events"), key_fixes_partition=False)
        self.archive = build_event_table("archive")
        self.held = build_event_table("held")
        self.diagnostics = build_log_line_table(
            "diagnostics",
            "logged_at timestamp, log_level string, logger string, message string",
        )
        self.quarantine = build_log_line_table("quarantine")

    def add_events(
        self, events_df: DataFrame, origin: str = "import", batch_id: int | None = None
    ) -> None:
        self.events.add(
            events_df.withColumns(
                {"origin": F.lit(origin), "log_date": utc.day("logged_at")}
            ),
            batch_id,
        )

    def add_lines(self, parsed_df: DataFrame, batch_id: int | None = None) -> None:
        """Route the deduplicated output of `parse_log_lines` to the table for each row's `line_kind`."""
        line_kind = F.col("line_kind")
        with_week_df = parsed_df.withColumn(
            "collected_week", utc.utc_week_start("collected_at")
        )
        side_by_side(
            parsed_df.sparkSession,
            partial(
                self.add_events,
                parsed_df.filter(line_kind == AUDIT),
                "log_lines",
                batch_id,
            ),
            partial(
                self.diagnostics.add,
                with_week_df.filter(line_kind == DIAGNOSTIC),
                batch_id,
            ),
            partial(
                self.quarantine.add,
                with_week_df.filter(line_kind == UNREADABLE),
                batch_id,
            ),
        )

    def compact(self) -> list[date]:
        """Compact small files in closed partitions and return the dates of the rewritten `events` partitions."""
        for table in (self.diagnostics, self.quarantine, self.archive):
            table.compact()
        return self.events.compact()

    def find(
        self, request_ids: Sequence[str], days: Collection[date] | None = None
    ) -> DataFrame:
        """Return current and archived events with the given request IDs, restricted to `days` if provided.

        Partitions outside `days` are never listed. Bloom filters skip row groups with no matching ID. Compacted
        partitions are sorted by request ID, so page indexes also skip most pages in the remaining row groups.
        """
        keys_df = from_records(
            self.events.spark,
            ({"request_id": rid} for rid in request_ids),
            "request_id string",
        )
        events_df = self.events.read(days).union(self.archive.read(days))
        return filter_by_keys(events_df, keys_df, "request_id").dropDuplicates(
            ["event_id"]
        )
