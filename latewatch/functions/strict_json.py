"""Strict, type-preserving parsing of JSON objects using built-in expressions.

`from_json` alone is too permissive for validation: it ignores text after the first value, and
`12` and `"12"` are indistinguishable when read as strings. Every string and numeric member value is
therefore tagged in place first, and the text is then parsed once into *tokens*:

    JSON      "12"    12     true    null    {"a": 1}          [1]
    token     ~12     :~12   true    NULL    {"~a":":~1"}      [1]

Numbers keep their original digits. Keys are tagged like any other string, so no input can forge the
untagged end sentinel that is appended to detect trailing content after the object.

The few inputs that could exceed the limits of Spark's parser are handled by `json_scanner` instead.
A container's token is only meant for type detection and for `parse_nested_fields`.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from latewatch.functions.basics import let, record
from latewatch.functions.json_scanner import (
    NUMBER,
    NUMBER_TAG,
    STRING_TAG,
    is_oversized,
    parse_oversized_members,
)

_SPACE = r"[ \t\r\n]*+"
_STRING = r'"((?:[^"\\]++|\\.)*+)"?'
_MEMBER_NUMBER = f"(:){_SPACE}({NUMBER})"
_FLAT_MEMBER = rf'{_STRING}{_SPACE}:{_SPACE}("(?:[^"\\]++|\\.)*+"|[^\s,}}]++)'
_END_SENTINEL = "end"
_RFC_8259_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "fault",
}


def _parse(text: Column, object_type: str, oversized_fallback: Column) -> Column:
    tagged = F.regexp_replace(
        text, f"{_STRING}|{_MEMBER_NUMBER}", f'$2"$2{STRING_TAG}$1$3"'
    )
    wrapped = F.concat(
        F.lit('{"items":['), tagged, F.lit(f',{{"{_END_SENTINEL}":""}}]}}')
    )

    def unwrap_object(result: Column) -> Column:
        items = result["items"]
        is_complete = (
            result["fault"].isNull()
            & (F.size(items) == 2)
            & F.get(items, 1)[_END_SENTINEL].isNotNull()
        )
        return F.when(is_complete, F.get(items, 0))

    parsed = let(
        F.from_json(
            wrapped, f"items array<{object_type}>, fault string", _RFC_8259_OPTIONS
        ),
        unwrap_object,
    )
    return F.when(is_oversized(text), oversized_fallback).otherwise(parsed)


def parse_object(text: Column) -> Column:
    """Parse all members of `text` into a map of tokens. Returns null unless it is exactly one RFC 8259 object."""
    return _parse(text, "map<string, string>", parse_oversized_members(text))


def _build_struct_schema(keys: Sequence[str]) -> str:
    return f"struct<{', '.join(f'`{STRING_TAG}{key}` string' for key in keys)}, `{_END_SENTINEL}` string>"


def parse_selected_fields(
    text: Column, keys: Sequence[str], nested_keys: Sequence[str] = ()
) -> Column:
    """Parse only `keys` and the `nested_keys` of their objects, which is cheaper than `parse_object`. See `field`."""

    def members_to_struct(members: Column) -> Column:
        tokens = {STRING_TAG + key: get_member(members, key) for key in keys}
        return F.when(
            members.isNotNull(),
            record({**tokens, _END_SENTINEL: F.lit(None).cast("string")}),
        )

    return _parse(
        text,
        _build_struct_schema(keys),
        let(parse_oversized_members(text, nested_keys), members_to_struct),
    )


def parse_nested_fields(token: Column, keys: Sequence[str]) -> Column:
    """Parse `keys` from an object token, like `parse_selected_fields`. Returns null for any other type."""
    return F.when(
        token.startswith("{"),
        F.from_json(token, _build_struct_schema(keys), _RFC_8259_OPTIONS),
    )


def field(fields: Column, key: str) -> Column:
    """Return the token for `key`, or null if it is missing. For a duplicate key, the last occurrence is used."""
    return fields[STRING_TAG + key]


def build_object_pattern(value_patterns: Mapping[str, str]) -> str:
    """Build a regex for an object with exactly these keys, in this order, whose values match the given patterns."""
    members = ",".join(
        f'(?>{_SPACE}"{re.escape(key)}"{_SPACE}:{_SPACE}(?:{value}){_SPACE})'
        for key, value in value_patterns.items()
    )
    return rf"\A{_SPACE}\{{{members}\}}{_SPACE}\z"


def _tagged_key(key: Column | str) -> Column:
    return F.concat(F.lit(STRING_TAG), F.lit(key))


def has_key(members: Column, key: Column | str) -> Column:
    return F.array_contains(F.map_keys(members), _tagged_key(key))


def member_keys(members: Column) -> Column:
    """Return the member keys in order, including duplicates."""
    return F.transform(F.map_keys(members), string_value)


def last_key_positions(keys: Column, target_keys: Sequence[str]) -> Column:
    """Return an array with the last 0-based index of each target key in `keys`, or null where the key is missing."""

    def positions_from_end(reversed_keys: Column) -> Column:
        return F.transform(
            F.lit(list(target_keys)),
            lambda key: F.array_position(reversed_keys, key).cast("int"),
        )

    return F.transform(
        let(F.reverse(keys), positions_from_end),
        lambda offset: F.when(offset > 0, F.size(keys) - offset),
    )


def find_unknown_keys(keys: Column, known_keys: Sequence[str]) -> Column:
    """Return each distinct, non-null `key` not in `known_keys` with its last index (`place`), ordered by first occurrence.

    Sorting makes duplicate keys adjacent, which keeps the cost near linear in the number of keys.
    """

    def deduplicate(sorted_entries: Column) -> Column:
        def run_boundaries(step: int) -> Column:
            return F.filter(
                sorted_entries,
                lambda entry, i: ~entry["key"].eqNullSafe(
                    F.get(sorted_entries, i + step)["key"]
                ),
            )

        def merge_boundaries(first: Column, last: Column) -> Column:
            return record(
                {"first": first["place"], "key": first["key"], "place": last["place"]}
            )

        return F.sort_array(
            F.zip_with(run_boundaries(-1), run_boundaries(1), merge_boundaries)
        )

    indexed_keys = F.transform(
        keys, lambda key, index: record({"key": key, "place": index})
    )
    return let(
        F.sort_array(
            F.filter(indexed_keys, lambda entry: ~entry["key"].isin(*known_keys))
        ),
        deduplicate,
    )


def get_member(members: Column, key: Column | str) -> Column:
    """Like `field`, but for the map returned by `parse_object`, which keeps every occurrence of a duplicate key."""
    position_from_end = F.array_position(
        F.reverse(F.map_keys(members)), _tagged_key(key)
    ).cast("int")
    return F.get(F.map_values(members), F.size(members) - position_from_end)


def type_name(token: Column) -> Column:
    """Return the token's JSON type: 'null', 'number', 'string', 'object', 'array' or 'boolean'."""
    return (
        F.when(token.isNull(), "null")
        .when(token.startswith(NUMBER_TAG), "number")
        .when(token.startswith(STRING_TAG), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .otherwise("boolean")
    )


def _strip_tag(token: Column, tag: str) -> Column:
    return F.when(token.startswith(tag), F.substr(token, F.lit(len(tag) + 1)))


def string_value(token: Column) -> Column:
    """Return the unescaped value of a JSON string, or null for any other type."""
    return _strip_tag(token, STRING_TAG)


def number_text(token: Column) -> Column:
    """Return the raw text of a JSON number, or null for any other type."""
    return _strip_tag(token, NUMBER_TAG)


def number_value(token: Column) -> Column:
    """Return a JSON number as a double, or null for any other type."""
    return number_text(token).cast("double")


def parse_integer(token: Column) -> Column:
    """Parse a JSON number into a struct of `has_fraction` and `value`, which is set only for integers that fit a bigint.

    Both fields are derived from the digits and exponent, so nothing is rounded. Any other type yields nulls.
    """

    def normalize(text: Column) -> Column:
        mantissa = F.substring_index(text, "e", 1)
        exponent = F.when(
            text.contains("e"), F.substring_index(text, "e", -1).cast("double")
        ).otherwise(0.0)
        trimmed_digits = F.rtrim(F.replace(mantissa, F.lit(".")), F.lit("0"))
        n_zeros = (
            exponent
            + F.length(F.substring_index(mantissa, ".", 1))
            - F.length(trimmed_digits)
        )
        return record({"digits": trimmed_digits, "n_zeros": n_zeros})

    def build_result(number: Column) -> Column:
        is_zero = number["digits"].isin("", "-")
        n_zeros = number["n_zeros"]
        integer_text = F.concat(
            number["digits"],
            F.repeat(F.lit("0"), F.when(n_zeros.between(0, 18), n_zeros).cast("int")),
        )
        value = F.when(is_zero, 0).otherwise(integer_text.try_cast("bigint"))
        return record({"value": value, "has_fraction": ~is_zero & (n_zeros < 0)})

    return let(let(F.lower(number_text(token)), normalize), build_result)


def extract_flat_values(text: Column) -> Column:
    """Extract each member's raw value from a well-formed text with no nested containers."""
    return F.regexp_extract_all(text, F.lit(_FLAT_MEMBER), 2)
