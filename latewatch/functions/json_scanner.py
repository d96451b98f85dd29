"""A scanner that finds the offsets of each value in a JSON object, to work around two Spark limitations.

First, Spark's parser is limited to 1,000 levels of nesting and keys of 50,000 characters, so the rare input that
could reach either limit is parsed here into `strict_json` tokens. Second, no built-in expression returns the
raw text of a nested value. No other input is sent to Python.
"""

import json
import re
from collections.abc import Callable, Collection
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

STRING_TAG = "~"
NUMBER_TAG = ":~"
NUMBER = r"-?+(?!0\d)\d++(?:\.\d++)?+(?:[eE][+-]?\d++)?+"

# Well below the parser's limits, whether it measures key length in characters or bytes.
_MAX_SAFE_DEPTH = 900
_MAX_SAFE_LENGTH = 10_000

_WHITESPACE = " \t\r\n"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_LEXEME = re.compile(
    rf"[{_WHITESPACE}]*+(?:({NUMBER}|true|false|null)|({_STRING}|[][{{}}:,]))", re.ASCII
)

# A lexeme's kind is its first character, except that numbers, booleans and null share this marker.
_SCALAR = "0"
_VALUE_START_TOKENS = _SCALAR + '"[{'


def scan_member_spans(text: str) -> list[tuple[str, int, int]] | None:
    """Return each member's key and value offsets, or None unless `text` is exactly one RFC 8259 object.

    The whole text is validated in a single non-recursive pass, so nesting depth is unlimited.
    """
    spans = []
    bracket_stack = []
    expected = "{"
    end = 0
    key, value_start = "", 0
    while expected and (lexeme := _LEXEME.match(text, end)):
        start, end = lexeme.span(lexeme.lastindex)
        kind = _SCALAR if lexeme.lastindex == 1 else text[start]
        if kind not in expected:
            return None
        is_top_level = len(bracket_stack) == 1
        if is_top_level and expected == _VALUE_START_TOKENS:
            value_start = start
        if kind == '"' and _SCALAR not in expected:
            key = text[start:end] if is_top_level else key
            expected = ":"
        elif kind in ":,":
            expected = '"' if kind + bracket_stack[-1] == ",}" else _VALUE_START_TOKENS
        elif kind in "{[":
            bracket_stack.append("}" if kind == "{" else "]")
            expected = ('"' if kind == "{" else _VALUE_START_TOKENS) + bracket_stack[-1]
        else:
            if kind in "}]":
                bracket_stack.pop()
            if len(bracket_stack) == 1:
                spans.append((json.loads(key), value_start, end))
            expected = "," + bracket_stack[-1] if bracket_stack else ""
    return None if expected or text[end:].strip(_WHITESPACE) else spans


def _to_token(raw_value: str, nested_keys: Collection[str] = ()) -> str | None:
    """Convert a raw JSON value to a token. Containers are emptied, except for an object's `nested_keys`."""
    if raw_value[0] == "{":
        spans = (
            (span for span in scan_member_spans(raw_value) if span[0] in nested_keys)
            if nested_keys
            else ()
        )
        members = (
            f"{json.dumps(STRING_TAG + key)}:{_token_to_json(raw_value[start:end])}"
            for key, start, end in spans
        )
        return "{" + ",".join(members) + "}"
    if raw_value[0] == '"':
        return STRING_TAG + json.loads(raw_value)
    return {"[": "[]", "n": None, "t": raw_value, "f": raw_value}.get(
        raw_value[0], NUMBER_TAG + raw_value
    )


def _token_to_json(raw_value: str) -> str:
    token = _to_token(raw_value)
    return token if raw_value[0] in "{[tf" else json.dumps(token)


def _encode_utf8(text: str | None) -> bytes | None:
    """Encode as UTF-8, replacing unpaired surrogates with a question mark as Spark does."""
    return text and text.encode(errors="replace")


def _map_members(
    texts: pa.Array, convert: Callable[[str, str], Any], result_type: pa.DataType
) -> pa.Array:
    """Apply `convert(key, raw_value)` to the members of each well-formed text, returning one list per text."""

    def convert_members(text: str) -> list | None:
        spans = scan_member_spans(text)
        return spans and [convert(key, text[start:end]) for key, start, end in spans]

    results = pa.array(
        [
            convert_members(data.decode(errors="replace"))
            for data in texts.drop_null().to_pylist()
        ],
        result_type,
    )
    is_not_null = texts.is_valid().to_numpy(zero_copy_only=False)
    return results.take(pa.array(is_not_null.cumsum() - 1, mask=~is_not_null))


def is_oversized(text: Column) -> Column:
    size = F.octet_length(text)
    return (size > _MAX_SAFE_LENGTH) | (
        (size > _MAX_SAFE_DEPTH)
        & (F.regexp_count(text, F.lit(r"[\[{]")) > _MAX_SAFE_DEPTH)
    )


def parse_oversized_members(text: Column, nested_keys: Collection[str] = ()) -> Column:
    """Parse `text` into a map of tokens if it is well-formed and `is_oversized`, otherwise return null."""

    def tokenize_member(key: str, raw_value: str) -> tuple[bytes, bytes | None]:
        return _encode_utf8(STRING_TAG + key), _encode_utf8(
            _to_token(raw_value, nested_keys)
        )

    @F.arrow_udf("map<string, string>")
    def parse_oversized(texts: pa.Array) -> pa.Array:
        return _map_members(texts, tokenize_member, pa.map_(pa.string(), pa.string()))

    return parse_oversized(F.when(is_oversized(text), text.cast("binary")))


def extract_nested_values(text: Column) -> Column:
    """Extract each member's raw value from a well-formed text with more than one opening bracket or brace."""

    @F.arrow_udf("array<string>")
    def slice_values(texts: pa.Array) -> pa.Array:
        return _map_members(
            texts, lambda _, raw_value: raw_value, pa.list_(pa.string())
        )

    has_second_brace = F.octet_length(F.substring_index(text, "{", 2)) < F.octet_length(
        text
    )
    return slice_values(
        F.when(text.contains("[") | has_second_brace, text.cast("binary"))
    )
