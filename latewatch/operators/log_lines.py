"""Turning the online service's raw output into typed audit events, row by row."""

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.functions import strict_json
from latewatch.functions.basics import let
from latewatch.functions.utc import MICROS_PER_SECOND
from latewatch.operators.audit import AUDIT_LOGGER
from latewatch.operators.frames import with_column_evaluated_once

AUDIT = "audit"
DIAGNOSTIC = "diagnostic"
UNREADABLE = "unreadable"

_TEXT_KEYS = ("logger", "message", "request_id", "model_version", "input_schema")
_LINE_KEYS = ("timestamp", "level", *_TEXT_KEYS, "prediction", "latency_ms")
_PREDICTION_KEYS = ("delay_risk", "risk_score", "confidence", "model_version", "status")
_ISO_TIMESTAMP = r"\A((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)\z"


def _parse_timestamp(text: Column) -> Column:
    """An ISO 8601 time with a zone, or null. The offset is applied here since a cast refuses those over 18 hours."""
    wall_clock = F.concat(
        F.regexp_extract(text, _ISO_TIMESTAMP, 1), F.lit("Z")
    ).try_cast("timestamp")
    minutes = F.substring(text, -5, 2).cast("bigint") * 60 + F.substring(
        text, -2, 2
    ).cast("bigint")
    east = (
        F.when(text.endswith("Z"), 0)
        .when(F.substring(text, -6, 1) == "+", minutes)
        .otherwise(-minutes)
    )
    instant = F.timestamp_micros(
        F.unix_micros(wall_clock) - east * 60 * MICROS_PER_SECOND
    )
    return F.when(text.rlike(_ISO_TIMESTAMP), instant)


def _string_field(fields: Column, key: str) -> Column:
    return strict_json.string_value(strict_json.field(fields, key))


def _number_field(fields: Column, key: str) -> Column:
    return strict_json.number_value(strict_json.field(fields, key))


def _parse_prediction(fields: Column) -> Column:
    typed = F.struct(
        strict_json.parse_integer(strict_json.field(fields, "delay_risk"))["value"]
        .try_cast("int")
        .alias("delay_risk"),
        *(
            _number_field(fields, key).alias(key)
            for key in ("risk_score", "confidence")
        ),
        *(_string_field(fields, key).alias(key) for key in ("model_version", "status")),
    )
    return F.when(fields.isNotNull(), typed)


def _event(fields: Column) -> Column:
    prediction = strict_json.parse_nested_fields(
        strict_json.field(fields, "prediction"), _PREDICTION_KEYS
    )
    return F.struct(
        let(_string_field(fields, "timestamp"), _parse_timestamp).alias("logged_at"),
        _string_field(fields, "level").alias("log_level"),
        *(_string_field(fields, key).alias(key) for key in _TEXT_KEYS),
        let(prediction, _parse_prediction).alias("prediction"),
        _number_field(fields, "latency_ms").alias("latency_ms"),
    )


@lru_cache(maxsize=1)
def _build_line_parser(application_id: str) -> Column:
    """This is slow to build, and is built once per application."""
    line = F.col("raw_line")
    return F.when(
        line.contains("{"),
        let(
            strict_json.parse_selected_fields(line, _LINE_KEYS, _PREDICTION_KEYS),
            _event,
        ),
    )


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Add the audit table's columns as far as `raw_line` has them, and its `line_kind`.

    A line is unreadable unless it is one JSON object with a real time, a level, a logger and a
    message. A value of the wrong JSON type is null.
    """
    event = _build_line_parser(lines.sparkSession.sparkContext.applicationId)
    parsed = with_column_evaluated_once(lines, "_event", event).select(
        *lines.columns, "_event.*"
    )
    incomplete = (
        F.isnull("logged_at")
        | F.isnull("log_level")
        | F.isnull("logger")
        | F.isnull("message")
    )
    kind = (
        F.when(incomplete, UNREADABLE)
        .when(F.col("logger") == AUDIT_LOGGER, AUDIT)
        .otherwise(DIAGNOSTIC)
    )
    return parsed.withColumn("line_kind", kind)
