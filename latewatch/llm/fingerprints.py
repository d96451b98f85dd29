"""Homomorphic document fingerprints, implemented with built-in Spark expressions only.

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of those vectors modulo a
power of two (Bellare and Micciancio, 1997). Fingerprints are therefore independent of paragraph order,
can be updated incrementally without the rest of the text, and sum to the fingerprint of a collection.

The vectors hold small signed integers, so their sum is also a random projection of the paragraph
counts, and two fingerprints give an estimate of paragraph overlap. Fingerprints detect accidental
changes; they are not secure against deliberately crafted collisions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.functions.basics import let

N_LANES = 128
LANE_BITS = 24

_PARAGRAPH_BITS = 8
_MODULUS = 2**LANE_BITS
_LANE_DIGITS = LANE_BITS // 4


def split_paragraphs(text: Column) -> Column:
    """Split `text` into its non-blank lines, without trimming them. Null text gives an empty array."""
    return F.filter(
        F.split(F.coalesce(text, F.lit("")), r"[\r\n]"),
        lambda line: F.btrim(line, F.lit(" \t")) != "",
    )


def _reduce_lane(lane: Column) -> Column:
    return lane.bitwiseAND(_MODULUS - 1).cast("int")


def fingerprint(text: Column) -> Column:
    """Hash the multiset of paragraphs in `text` to an array of `N_LANES` integers; all zeros if there are none."""

    def add_paragraph(sums: Column, digest: Column) -> Column:
        return F.transform(
            sums, lambda total, lane: total + _hash_paragraph_lane(digest, lane)
        )

    digests = F.transform(
        split_paragraphs(text), lambda paragraph: F.unhex(F.sha2(paragraph, 256))
    )
    zeros = F.array_repeat(F.lit(0).cast("bigint"), N_LANES)
    return F.aggregate(
        digests, zeros, add_paragraph, lambda sums: F.transform(sums, _reduce_lane)
    )


def _hash_paragraph_lane(digest: Column, lane: Column) -> Column:
    """Hash a digest for one lane. The lane index goes first, so each lane is a distinct hash of the whole digest."""
    return F.shiftright(F.xxhash64(lane, digest), 64 - _PARAGRAPH_BITS)


def combine_fingerprints(left: Column, right: Column) -> Column:
    """Return the fingerprint of the combined paragraphs of two fingerprints."""
    return F.zip_with(left, right, lambda x, y: _reduce_lane(x + y))


def insert(base_fingerprint: Column, text: Column) -> Column:
    """Return `base_fingerprint` updated for inserting the paragraphs of `text` at any position."""
    return combine_fingerprints(base_fingerprint, fingerprint(text))


def delete(base_fingerprint: Column, text: Column) -> Column:
    """Return `base_fingerprint` updated for removing the paragraphs of `text`. This is the inverse of `insert`."""
    return F.zip_with(
        base_fingerprint, fingerprint(text), lambda x, y: _reduce_lane(x - y)
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of paragraphs two texts share (Dice coefficient), from 0 to 1 and within about 0.1.

    The result is 1 only for equal fingerprints, including those of two empty texts.
    """

    def sign_extend(lane: Column) -> Column:
        return F.shiftright(F.shiftleft(lane, 32 - LANE_BITS), 32 - LANE_BITS).cast(
            "bigint"
        )

    def inner_product(xs: Column, ys: Column) -> Column:
        products = F.zip_with(xs, ys, lambda x, y: sign_extend(x) * sign_extend(y))
        return F.aggregate(
            products, F.lit(0).cast("bigint"), lambda acc, product: acc + product
        )

    def dice_coefficient(pair: Column) -> Column:
        sum_of_squares = inner_product(pair[0], pair[0]) + inner_product(
            pair[1], pair[1]
        )
        estimate = F.try_divide(2 * inner_product(pair[0], pair[1]), sum_of_squares)
        return F.greatest(F.coalesce(estimate, F.lit(1.0)), F.lit(0.0))

    return let(F.array(left, right), dice_coefficient)


def to_hex(lanes: Column) -> Column:
    """Encode a fingerprint as a lowercase hexadecimal string."""
    return F.lower(
        F.array_join(
            F.transform(lanes, lambda lane: F.lpad(F.hex(lane), _LANE_DIGITS, "0")), ""
        )
    )


def from_hex(hex_string: Column) -> Column:
    lanes = F.regexp_extract_all(hex_string, F.lit(f".{{{_LANE_DIGITS}}}"), 0)
    return F.transform(lanes, lambda lane: F.conv(lane, 16, 10).cast("int"))


def with_fingerprints(
    docs: DataFrame, column: str = "text", name: str = "fingerprint"
) -> DataFrame:
    """Add the fingerprint of `column` as column `name`, without a shuffle. Null, empty and blank texts get zeros."""
    return docs.withColumn(name, fingerprint(F.col(column)))


def aggregate_fingerprints(
    docs: DataFrame, keys: Sequence[str], column: str = "text"
) -> DataFrame:
    """Compute one `fingerprint` over all paragraphs of each group, to check that copies of a source or shard match.

    Every row is included, and null keys form a group. Lanes are partially aggregated before the shuffle,
    so groups can be arbitrarily large.
    """
    lanes_df = docs.select(
        F.struct(*keys).alias("group"), fingerprint(F.col(column)).alias("lanes")
    )
    lane_sums = F.array(
        *(_reduce_lane(F.sum(F.col("lanes")[lane])) for lane in range(N_LANES))
    )
    return (
        lanes_df.groupBy("group")
        .agg(lane_sums.alias("fingerprint"))
        .select("group.*", "fingerprint")
    )
