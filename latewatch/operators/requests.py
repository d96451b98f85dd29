"""Validation of raw scoring requests. Every step is row-wise and supports batch and streaming DataFrames.

Numeric coercion is lenient (`"12.5"`, `250.0` and `true` all convert); all other checks are strict.
Values are never defaulted, rounded or clipped.

The checks are compiled from a `Record`. Most payloads take the *fast path*: they contain exactly the
schema's fields, in order, each with a numeric value. A single regex verifies this, and the values are extracted
directly from the text. Only the remaining payloads, and those with an out-of-range value, need a full JSON parse.
"""

import json
from collections.abc import Sequence
from functools import lru_cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.features import (
    FEATURE_NAMES,
    NO_KEY_CORRECTIONS,
    ORDER_SCHEMA,
    Feature,
    KeyFixes,
    Record,
)
from latewatch.functions import strict_json
from latewatch.functions.basics import let, translate
from latewatch.functions.json_scanner import NUMBER, extract_nested_values
from latewatch.operators.frames import with_column_evaluated_once
from latewatch.operators.orders import is_valid_order, range_error

_SMALL_INTEGER = r"-?+(?!0\d)\d{1,18}+"
_DECIMAL_TEXT = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_WHOLE_TEXT = r"\A\s*+([+-]?\d++)(?:\.0++)?\s*+\z"
_NON_FINITE_TEXT = r"(?i)\A\s*+[+-]?(?:inf|infinity|nan)\s*+\z"

ERROR_MESSAGES = {
    "json_invalid": "the payload is not exactly one JSON object",
    "missing": "this field is required",
    "extra_forbidden": "this field is not part of the record",
    "int_type": "expected a whole number, not null, an array or an object",
    "int_parsing": "this text does not spell a whole number",
    "int_parsing_size": "this whole number does not fit 64 bits",
    "int_from_float": "expected a whole number, but this one has a fraction",
    "float_type": "expected a number, not null, an array or an object",
    "float_parsing": "this text does not spell a decimal number",
    "finite_number": "the number has to be finite",
    "greater_than_equal": "the value is below the field's range",
    "less_than_equal": "the value is above the field's range",
}


def _fast_path_members(payload: Column, record: Record) -> Column:
    """Split a fast-path payload into `key:value` strings, or return null for other payloads. Numbers may be quoted."""
    patterns = {
        field.name: _SMALL_INTEGER if field.whole else NUMBER for field in record.fields
    }
    object_pattern = strict_json.build_object_pattern(
        {name: f'{regex}|"{regex}"' for name, regex in patterns.items()}
    )
    return F.when(payload.rlike(object_pattern), F.split(payload, ","))


def _fast_path_values(members: Column, record: Record) -> Column:
    *raw_values, last = (
        F.substring_index(members[i], ":", -1) for i in range(len(record.fields))
    )
    values = (
        F.replace(text, F.lit('"')).cast(field.data_type).alias(field.name)
        for text, field in zip(
            [*raw_values, F.substring_index(last, "}", 1)], record.fields
        )
    )
    return F.when(members.isNotNull(), F.struct(*values))


def _boolean_value(token: Column) -> Column:
    return F.when(token == "true", 1).when(token == "false", 0)


def _parse_double(token: Column) -> tuple[Column, Column]:
    """Return the token as a double, and the error type to report if that value is null."""
    text = strict_json.string_value(token)
    from_text = F.when(text.rlike(_DECIMAL_TEXT), text.cast("double")).when(
        text.rlike(_NON_FINITE_TEXT), float("nan")
    )
    value = F.coalesce(
        strict_json.number_value(token), from_text, _boolean_value(token)
    )
    return value, F.when(text.isNotNull(), "float_parsing").otherwise("float_type")


def _parse_bigint(token: Column) -> tuple[Column, Column]:
    """Return the token as a bigint, and the error type to report if that value is null."""
    number = strict_json.parse_integer(token)
    text = strict_json.string_value(token)
    from_text = F.regexp_extract(text, _WHOLE_TEXT, 1).try_cast("bigint")
    value = F.coalesce(number["value"], from_text, _boolean_value(token))
    error = (
        F.when(number["has_fraction"], "int_from_float")
        .when(
            strict_json.number_text(token).isNotNull() | text.rlike(_WHOLE_TEXT),
            "int_parsing_size",
        )
        .when(text.isNotNull(), "int_parsing")
        .otherwise("int_type")
    )
    return value, error


def _error_struct(field: Column, error_type: Column, raw_input: Column) -> Column:
    return F.struct(
        field.cast("string").alias("field"),
        error_type.alias("type"),
        translate(ERROR_MESSAGES, error_type).alias("message"),
        raw_input.alias("input"),
    )


def _partial_error(field: Column, error_type: Column, place: Column) -> Column:
    """Build an error whose input is resolved later from the member index `place` (null for a missing field)."""
    return F.struct(
        field.alias("field"), error_type.alias("type"), place.alias("place")
    )


def _checked(spec: Column, place: Column, token: Column) -> Column:
    """Return a field's `value` (`bigint` or `double`, per `spec`) and its `fault`, whose type is null if valid."""
    as_bigint, bigint_error = _parse_bigint(token)
    as_double, double_error = _parse_double(token)
    is_integer = spec["whole"]

    def with_error(value: Column) -> Column:
        number = F.coalesce(value["double"], value["bigint"])
        error_type = (
            F.when(
                number.isNotNull(),
                range_error(number, spec["minimum"], spec["maximum"]),
            )
            .when(place.isNull(), "missing")
            .when(is_integer, bigint_error)
            .otherwise(double_error)
        )
        return F.struct(
            value.alias("value"),
            _partial_error(spec["name"], error_type, place).alias("fault"),
        )

    typed_value = F.struct(
        F.when(is_integer, as_bigint).alias("bigint"),
        F.when(~is_integer, as_double).alias("double"),
    )
    return let(typed_value, with_error)


def _apply_key_fixes(keys: Column, fixes: KeyFixes) -> Column:
    """Apply `fixes` to the keys. Dropped keys become null so that the others keep their positions."""

    def fix_key(key: Column) -> Column:
        new_key = translate(dict(fixes.renamed), key).cast("string")
        return F.when(~F.array_contains(keys, new_key), new_key).when(
            ~key.isin(list(fixes.dropped)), key
        )

    return F.transform(keys, fix_key)


def _validate_payload(payload: Column, record: Record, fixes: KeyFixes) -> Column:
    """Return a struct of the payload's field values and all `errors`, or null if the payload is malformed."""
    specs_json = F.lit(json.dumps([field._asdict() for field in record.fields]))
    specs = F.from_json(
        specs_json,
        "array<struct<name string, minimum double, maximum double, whole boolean>>",
    )

    def validate_fields(parsed: Column, keys: Column, positions: Column) -> Column:
        def token_at(place: Column) -> Column:
            return F.get(F.map_values(parsed["members"]), place)

        def check_field(numbers: Column, spec: Column, i: Column) -> Column:
            """Validate one field. Return null for the common case: a double given as an in-range JSON number."""
            in_range = (
                numbers[i].isNotNull()
                & range_error(numbers[i], spec["minimum"], spec["maximum"]).isNull()
            )
            return F.when(
                spec["whole"] | ~in_range,
                let(token_at(positions[i]), partial(_checked, spec, positions[i])),
            )

        def resolve_errors(partial_errors: Column) -> Column:
            def attach_inputs(raw_values: Column) -> Column:
                return F.transform(
                    partial_errors,
                    lambda e: _error_struct(
                        e["field"], e["type"], F.get(raw_values, e["place"])
                    ),
                )

            errors = let(
                F.coalesce(parsed["nested"], strict_json.extract_flat_values(payload)),
                attach_inputs,
            )
            return F.when(F.size(partial_errors) > 0, errors).otherwise(F.array())

        def build_result(numbers: Column, checks: Column) -> Column:
            def field_value(i: int, field: Feature) -> Column:
                checked = checks[i]["value"][field.data_type]
                return checked if field.whole else F.coalesce(numbers[i], checked)

            values = (
                field_value(i, field).alias(field.name)
                for i, field in enumerate(record.fields)
            )
            unknown_keys = strict_json.find_unknown_keys(keys, record.names)
            partial_errors = F.concat(
                F.filter(checks["fault"], lambda error: error["type"].isNotNull()),
                F.transform(
                    unknown_keys,
                    lambda x: _partial_error(
                        x["key"], F.lit("extra_forbidden"), x["place"]
                    ),
                ),
            )
            return F.struct(
                *values, let(partial_errors, resolve_errors).alias("errors")
            )

        def run_checks(numbers: Column) -> Column:
            return let(
                F.transform(specs, lambda spec, i: check_field(numbers, spec, i)),
                partial(build_result, numbers),
            )

        return let(
            F.transform(
                positions, lambda place: strict_json.number_value(token_at(place))
            ),
            run_checks,
        )

    def validate_if_well_formed(parsed: Column) -> Column:
        def validate_with_keys(keys: Column) -> Column:
            return let(
                strict_json.last_key_positions(keys, record.names),
                partial(validate_fields, parsed, keys),
            )

        keys = strict_json.member_keys(parsed["members"])
        keys = (
            keys
            if fixes == NO_KEY_CORRECTIONS
            else let(keys, partial(_apply_key_fixes, fixes=fixes))
        )
        return F.when(parsed["members"].isNotNull(), let(keys, validate_with_keys))

    members = strict_json.parse_object(payload)
    nested = extract_nested_values(payload)
    return let(
        F.struct(members.alias("members"), nested.alias("nested")),
        validate_if_well_formed,
    )


@lru_cache(maxsize=8)
def _validation_columns(
    application_id: str, record: Record, fixes: KeyFixes
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Build the expensive intermediate columns, in dependency order, and the output columns. Cached per application."""
    fixes.check_against(record)
    payload, fast_path, to_parse, parsed = map(
        F.col, ("payload", "_plain", "payload to parse", "_parsed")
    )
    is_fast_path_valid = F.coalesce(is_valid_order(fast_path, record), F.lit(False))
    intermediate_cols = {
        "_members": _fast_path_members(payload, record),
        "_plain": _fast_path_values(F.col("_members"), record),
        # Spark evaluates a Python UDF's arguments for every row, even when the call is inside a conditional.
        "payload to parse": F.when(~is_fast_path_valid, payload),
        "_parsed": F.when(
            to_parse.isNotNull(), _validate_payload(to_parse, record, fixes)
        ),
    }
    malformed_errors = F.array(
        _error_struct(F.lit(None), F.lit("json_invalid"), payload)
    )
    return intermediate_cols, {
        **{name: F.coalesce(fast_path[name], parsed[name]) for name in record.names},
        "errors": F.when(is_fast_path_valid, F.array()).otherwise(
            F.coalesce(parsed["errors"], malformed_errors)
        ),
        "is_valid": F.coalesce(
            F.array_size(parsed["errors"]) == 0, fast_path.isNotNull()
        ),
    }


def validate_requests(
    requests: DataFrame,
    record: Record = ORDER_SCHEMA,
    fixes: KeyFixes = NO_KEY_CORRECTIONS,
) -> DataFrame:
    """Validate each request's `payload` after applying `fixes`, adding `is_valid`, `errors` and the typed fields.

    The fields are only reliable where `is_valid` is true. Each error has a `field`, `type`, `message` and
    `input`: the raw text of the key's last value, or null if the key is missing. There is at most one
    error per field, in schema order, followed by one per unknown key. A malformed payload has a single
    error, with a null field and the whole payload as its input.
    """
    intermediate_cols, output_cols = _validation_columns(
        requests.sparkSession.sparkContext.applicationId, record, fixes
    )
    for name, column in intermediate_cols.items():
        requests = with_column_evaluated_once(requests, name, column)
    return requests.withColumns(output_cols).drop(*intermediate_cols)


def with_json_types(requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter to well-formed requests and add `json_types`: the JSON type for each of `keys`, or 'absent'."""

    def get_types(members: Column) -> Column:
        def get_type(key: Column) -> Column:
            json_type = let(strict_json.get_member(members, key), strict_json.type_name)
            return F.when(strict_json.has_key(members, key), json_type).otherwise(
                "absent"
            )

        return F.when(
            members.isNotNull(), F.transform(F.array(*map(F.lit, keys)), get_type)
        )

    payload = F.col("payload")
    is_fast_path = payload.rlike(
        strict_json.build_object_pattern(dict.fromkeys(FEATURE_NAMES, NUMBER))
    )
    fast_path_types = F.array(
        *(F.lit("number" if key in FEATURE_NAMES else "absent") for key in keys)
    )
    types = F.when(is_fast_path, fast_path_types).otherwise(
        let(strict_json.parse_object(payload), get_types)
    )
    return with_column_evaluated_once(requests, "json_types", types).filter(
        F.col("json_types").isNotNull()
    )


def assign_request_ids(requests: DataFrame) -> DataFrame:
    """Keep the caller's `request_id`, even if empty; if it is null, generate one and set `id_generated`.

    Generated IDs are derived deterministically from the request, so they are stable across retries and outputs.
    """
    fingerprint = F.lower(F.hex(F.xxhash64("intake_id", "received_at", "payload")))
    generated_id = F.concat_ws(
        "-", F.lit("req"), F.col("intake_id").cast("string"), fingerprint
    )
    return requests.withColumns(
        {
            "id_generated": F.col("request_id").isNull(),
            "request_id": F.coalesce("request_id", generated_id),
        }
    )


def identify_and_validate_requests(
    requests: DataFrame, record: Record = ORDER_SCHEMA
) -> DataFrame:
    """Assign request IDs and validate the requests. Only rejected requests keep their `payload`."""
    validated = validate_requests(assign_request_ids(requests), record)
    return validated.withColumn("payload", F.when(~F.col("is_valid"), F.col("payload")))


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    return requests.dropDuplicates(["intake_id"])


def rejection_aggs() -> list[Column]:
    """Return the `n_requests`, `n_rejected` and `rejection_rate` aggregates for deduplicated, validated requests."""
    n_requests = F.count("*")
    n_rejected = F.count_if(~F.col("is_valid"))
    return [
        n_requests.alias("n_requests"),
        n_rejected.alias("n_rejected"),
        (n_rejected / n_requests).alias("rejection_rate"),
    ]
