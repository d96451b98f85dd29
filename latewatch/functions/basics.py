"""General-purpose column expressions."""

import sys
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_PUSHDOWN_VALUES = 500


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once no matter how often the body references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def is_finite(value: Column) -> Column:
    """Return false for positive or negative infinity and for NaN, which Spark orders above every number."""
    return value.between(-sys.float_info.max, sys.float_info.max)


def valid_duration_or_null(name: str) -> Column:
    """Return the duration if it is finite and non-negative, otherwise null."""
    return F.when(F.col(name).between(0.0, sys.float_info.max), F.col(name))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def or_zero(name: str) -> Column:
    """Replace nulls with 0, e.g. in a count column after an outer join."""
    return F.coalesce(F.col(name), F.lit(0)).alias(name)


def isin_bigints(expression: str, values: Iterable[int]) -> Column:
    """Build an IN predicate for a SQL expression and thousands of bigints, avoiding `isin`'s JVM call per value."""
    literals = ", ".join(f"{value:d}L" for value in values)
    return F.expr(f"{expression} in ({literals})" if literals else "false")


def isin_pushdown(name: str, values: Sequence[int | str | bytes]) -> Column:
    """Build an IN predicate for up to `MAX_PUSHDOWN_VALUES` values, each checked against Parquet's page indexes.

    An IN list of more than ten values is pushed down only as a min/max range, so long lists are split and ORed together.
    """

    def build_or_tree(literals: Sequence[str]) -> str:
        mid = len(literals) // 2
        return (
            f"({build_or_tree(literals[:mid])} or {build_or_tree(literals[mid:])})"
            if mid > 4
            else build_in_clause(literals)
        )

    def build_in_clause(literals: Sequence[str]) -> str:
        return f"{name} in ({', '.join(literals)})" if literals else "false"

    encoded = (value.encode() if isinstance(value, str) else value for value in values)
    return F.expr(
        build_or_tree(
            [
                f"{value:d}L" if isinstance(value, int) else f"string(x'{value.hex()}')"
                for value in encoded
            ]
        )
    )


def is_in_ranges(name: str, ranges: Sequence[tuple[int, int]]) -> Column:
    """Check whether a bigint is in any of one or more inclusive ranges. Each is pushed down to Parquet's page indexes."""

    def build_or_tree(subset: Sequence[tuple[int, int]]) -> str:
        mid, (start, end) = len(subset) // 2, subset[0]
        if mid:
            return f"({build_or_tree(subset[:mid])} or {build_or_tree(subset[mid:])})"
        return f"({name} >= {start:d}L and {name} <= {end:d}L)"

    return F.expr(build_or_tree(ranges))


def record(fields: Mapping[str, Any]) -> Column:
    """Build a struct from a mapping of field names to columns or literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def lookup_constant(constants: Sequence[Any], index: Column) -> Column:
    """Return `constants[index]`, or null if the index is null."""
    return F.get(F.array(*map(F.lit, constants)), index)


def translate(mapping: Mapping[Any, Any], key: Column) -> Column:
    """Return `mapping[key]`, or null if the key is not found."""
    if not mapping:
        return F.lit(None)
    return F.try_element_at(
        F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair)), key
    )


def all_of(conditions: Sequence[Column]) -> Column:
    """AND the conditions as a balanced tree, since chaining hundreds of them would overflow the planner's stack."""
    mid = len(conditions) // 2
    return all_of(conditions[:mid]) & all_of(conditions[mid:]) if mid else conditions[0]
