"""Record schemas: the fields of a purchase order and their allowed values.

The default schema has six features. A custom schema can be declared and is then used to validate both requests and orders.
"""

import math
import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple, Self

# Column names that the jobs use alongside a record's fields.
_RESERVED_NAMES = frozenset(
    """intake_id request_id id_generated received_at received_date source_system payload errors is_valid
    order_id vendor_id label is_test label_test_size delay_risk risk_score confidence model_version
    broken_rules latency_ms arm tried group_no fold_no donor
    landed_at landing_day stable_ms canary_ms rollout_state""".split()
)
_FIELD_TYPES = {"bigint": True, "double": False}


class RecordError(ValueError):
    """Raised when a record schema or its key corrections are invalid."""


class MissingFeaturesError(ValueError):
    """Raised when a table or record is missing features that a job requires."""


class Feature(NamedTuple):
    """A required numeric field. Bounds are inclusive, and None means unbounded. Values must be finite."""

    name: str
    minimum: float | None = None
    maximum: float | None = None
    whole: bool = False

    @property
    def data_type(self) -> str:
        return "bigint" if self.whole else "double"


def _validate_field(field: Feature) -> None:
    if (
        not re.fullmatch(r"[A-Za-z]\w*", field.name, re.ASCII)
        or field.name.lower() in _RESERVED_NAMES
    ):
        raise RecordError(
            f"{field.name!r} is reserved, or isn't a letter followed by letters, digits and underscores"
        )
    # Range checks use doubles, which represent integers exactly only up to 2**53.
    bounds = [bound for bound in field[1:3] if bound is not None]
    abs_limit = 2**53 if field.whole else math.inf
    if not all(
        isinstance(bound, int | float) and abs(bound) < abs_limit for bound in bounds
    ) or bounds != sorted(bounds):
        raise RecordError(
            f"{field.name} can't range from {field.minimum!r} to {field.maximum!r}"
        )


@dataclass(frozen=True)
class Record:
    """The exact set of fields a request must contain, in feature order."""

    fields: tuple[Feature, ...]

    def __post_init__(self) -> None:
        for field in self.fields:
            _validate_field(field)
        if not self.fields or len({name.lower() for name in self.names}) < len(
            self.fields
        ):
            raise RecordError(
                f"a record needs fields whose names differ in more than case, not {list(self.names)}"
            )

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(field.name for field in self.fields)

    @classmethod
    def declare(cls, field_specs: Iterable[Mapping[str, Any]]) -> Self:
        """Build a schema from specs with a `name`, a `type` ('bigint' or 'double') and optional `minimum` and `maximum`."""

        def parse_field(
            name: str = "",
            minimum: float | None = None,
            maximum: float | None = None,
            **options: str,
        ) -> Feature:
            if options.keys() != {"type"} or options["type"] not in _FIELD_TYPES:
                raise RecordError(
                    f"beside its bounds, {name!r} needs just a type of {list(_FIELD_TYPES)}, not {options}"
                )
            is_integer = _FIELD_TYPES[options["type"]]
            bounds = (
                float(bound) if isinstance(bound, int) and not is_integer else bound
                for bound in (minimum, maximum)
            )
            return Feature(name, *bounds, is_integer)

        return cls(tuple(parse_field(**spec) for spec in field_specs))


@dataclass(frozen=True)
class KeyFixes:
    """Payload keys to rename or drop. Keys are matched exactly, and values are never modified.

    `renamed` holds (source, target) key pairs; a rename is skipped if the payload already contains the target key.
    """

    renamed: tuple[tuple[str, str], ...] = ()
    dropped: tuple[str, ...] = ()

    def check_against(self, schema: Record) -> None:
        source_keys = [key for key, _ in self.renamed] + list(self.dropped)
        if len({*source_keys, *schema.names}) < len(source_keys) + len(schema.names):
            raise RecordError(
                f"each of {source_keys} can be fixed only once, and none may be a field of the record"
            )
        if unknown_targets := [
            name for _, name in self.renamed if name not in schema.names
        ]:
            raise RecordError(
                f"keys can't be renamed to {unknown_targets}, since the record has only {list(schema.names)}"
            )


NO_KEY_CORRECTIONS = KeyFixes()

# The default purchase order fields, in standard feature order.
FEATURES = (
    Feature("order_qty", minimum=1, whole=True),
    Feature("lead_time_days", minimum=0.0),
    Feature("vendor_reliability_score", minimum=0.0, maximum=1.0),
    Feature("days_until_due", minimum=0.0),
    Feature("historical_delay_rate", minimum=0.0, maximum=1.0),
    Feature("inventory_buffer_days", minimum=0.0),
)
ORDER_SCHEMA = Record(FEATURES)
FEATURE_NAMES = ORDER_SCHEMA.names


def require_features(
    columns: Collection[str], expected: Sequence[str] = FEATURE_NAMES
) -> None:
    """Raise `MissingFeaturesError` if any expected feature is missing, so that bad input fails before a job starts."""
    missing = [name for name in expected if name not in columns]
    if missing:
        raise MissingFeaturesError(
            f"the input has no column for {missing}; the features expected are {list(expected)}"
        )
