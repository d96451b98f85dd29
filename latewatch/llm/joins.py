"""A lookup join that avoids shuffling the corpus text when the lookup table is small enough to broadcast."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.operators.joins import skew_aware_join

MOST_BROADCAST_BYTES = 16 * 2**20


def make_lookup_join(lookup_df: DataFrame) -> Callable[..., DataFrame]:
    """Return a function that joins against `lookup_df`, which should be materialized so that measuring it is cheap.

    A small table is broadcast. A larger one falls back to `skew_aware_join`, a shuffle join that splits hot keys.
    """
    n_bytes = (
        lookup_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )

    def join(
        facts_df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        profile: DataFrame | None = None,
    ) -> DataFrame:
        if n_bytes <= MOST_BROADCAST_BYTES:
            return facts_df.join(F.broadcast(lookup_df), list(keys), how)
        return skew_aware_join(facts_df, lookup_df, keys, how, profile)

    return join
