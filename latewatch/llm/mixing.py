"""Mix sources to target weights when some sources are too small to supply their share.

Capped water-filling converts weights into target sizes: each source is capped at `max_epochs` times its size,
and its shortfall is redistributed among the others by weight until no source exceeds its cap. Each document
is then repeated once per whole epoch of its source, and a seeded sample supplies the fractional epoch.

Only ids and sizes are ever sorted. The sample is stored as a few thresholds per source, so applying a plan
needs only a lookup by source and never a document-level join.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.functions.basics import record
from latewatch.functions.draws import DEFAULT_SEED, random_bigint
from latewatch.llm.joins import make_lookup_join
from latewatch.operators.frames import with_column_evaluated_once
from latewatch.operators.ordered import running
from latewatch.sources.scratch import materialize

# A sample that falls short of its source's target by more than this fraction is topped up with smaller documents.
_TARGET_TOLERANCE = 0.001

# Fraction of a document that must fit in each sampling pass. The last pass may overshoot to get closer to the target.
_PASS_FIT_FRACTIONS = (1.0, 1.0, 0.5)


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Returns null for null text."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


def _size(size: Column | None) -> Column:
    return F.greatest(
        (word_count(F.col("text")) if size is None else size).cast("bigint"), F.lit(0)
    )


def compute_document_sizes(docs_df: DataFrame, size: Column | None = None) -> DataFrame:
    """Return a materialized table with the `doc_id`, `source` and `size` of every row.

    Size defaults to the word count of `text`. Pass `size` to use another measure, such as tokens. Null sizes become 0.
    """
    return materialize(docs_df.select("doc_id", "source", _size(size).alias("size")))


def compute_source_sizes(sizes_df: DataFrame) -> DataFrame:
    """Return the total `source_size` of each `source`. Rows with a null source are treated as one source."""
    return sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))


def water_fill(sources_df: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a `target` column with each source's share of `budget` to a table with `source_size` and `weight`.

    A source with a null or non-positive weight gets a target of 0. If the remaining sources can't meet the
    budget, each is assigned its cap. Each iteration runs one aggregation and caps at least one more source.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError(
            "the budget must not be negative, and max_epochs must be positive"
        )
    sources_df = materialize(sources_df)
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        aggregates = F.sum(F.when(is_capped, F.col("source_size"))), F.sum(
            F.when(~is_capped, weight)
        )
        capped_size, uncapped_weight = (
            sources_df.filter(weight > 0).agg(*aggregates).first()
        )
        next_level = (
            (budget - max_epochs * (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources_df.withColumn("target", F.least(cap, level * weight))
        level = next_level


def _with_source_key(df: DataFrame) -> DataFrame:
    """Add `source_key`, which wraps `source` in a struct to make it a null-safe join key."""
    return df.withColumn("source_key", F.struct("source"))


def _sampling_hash(seed: int) -> Column:
    return random_bigint(F.struct("doc_id", "size"), "fractional epoch", seed)


def _is_sampled() -> Column:
    """Return whether a row's `size` and `draw` are both within any one of its source's `cut_offs`."""
    return F.exists(
        "cut_offs",
        lambda cutoff: (F.col("size") <= cutoff["size"])
        & (F.col("draw") <= cutoff["draw"]),
    )


def _run_sampling_pass(
    candidates_df: DataFrame, underfilled_df: DataFrame, fit_fraction: float
) -> DataFrame:
    """For each source, return the `cut_off` up to which unsampled documents fit its `gap`, and the size `filled`."""
    gap = F.col("gap")
    max_size = F.col("gap") / fit_fraction
    remaining_df = make_lookup_join(
        underfilled_df.select("source_key", "gap", "cut_offs")
    )(candidates_df, ["source_key"])
    remaining_df = remaining_df.filter((F.col("size") <= max_size) & ~_is_sampled())
    amounts_df = remaining_df.groupBy("source_key", "gap", "draw").agg(
        F.sum("size").alias("amount")
    )
    cumulative_df = running(
        amounts_df, ["source_key"], ["draw"], {"amount": F.col("amount")}
    )
    selected_df = cumulative_df.filter(
        F.col("amount_before") + fit_fraction * F.col("amount") <= gap
    )
    return selected_df.groupBy("source_key").agg(
        record({"size": F.max(max_size), "draw": F.max("draw")}).alias("cut_off"),
        F.sum("amount").alias("filled"),
    )


@dataclass(frozen=True)
class MixPlan:
    """Defines how many copies of each document in `sizes` go into the mix. `sources` has one row per source."""

    sizes: DataFrame
    sources: DataFrame
    seed: int

    def _with_copies(self, sized_df: DataFrame) -> DataFrame:
        keyed_df = _with_source_key(sized_df).withColumn(
            "draw", _sampling_hash(self.seed)
        )
        planned_df = make_lookup_join(self.sources)(
            keyed_df, ["source_key"], "left", profile=_with_source_key(self.sizes)
        )
        return planned_df.withColumn(
            "copies",
            F.coalesce(F.col("whole_epochs") + _is_sampled().cast("int"), F.lit(0)),
        )

    def allocations(self) -> DataFrame:
        """Return each document's number of `copies` and their total size (`taken`), plus its source's size and target."""
        planned_df = self._with_copies(self.sizes)
        allocated_size = (F.col("copies") * F.col("size")).alias("taken")
        return planned_df.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            allocated_size,
            "source",
            "copies",
        )

    def mix(self, docs_df: DataFrame, size: Column | None = None) -> DataFrame:
        """Return one row per planned document copy, with a 1-based `epoch`. `size` must match the plan's size measure."""
        packed_df = docs_df.select(
            "doc_id",
            "source",
            F.struct("*").alias("document"),
            _size(size).alias("measured"),
        )
        planned_df = self._with_copies(
            with_column_evaluated_once(packed_df, "size", F.col("measured"))
        )
        exploded_df = planned_df.select(
            "document",
            F.posexplode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))),
        )
        return exploded_df.select(
            F.col("document").withField("epoch", F.col("pos") + 1).alias("copy")
        ).select("copy.*")


def plan_mix(
    sizes_df: DataFrame, targets_df: DataFrame, seed: int = DEFAULT_SEED
) -> MixPlan:
    """Plan a mix that meets the targets from `water_fill` using the documents from `compute_document_sizes`.

    Sources without a target get no copies. For the fractional epoch, whole documents are selected in seeded
    random order while they fit, and later passes fill the remaining gap with smaller documents. Rows with the
    same id and size are selected or skipped together.
    """
    whole_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    sources_df = _with_source_key(targets_df).select(
        "source_key",
        "source_size",
        "target",
        whole_epochs.alias("whole_epochs"),
        (F.col("target") - whole_epochs * F.col("source_size")).alias("gap"),
        F.array().cast("array<struct<size double, draw bigint>>").alias("cut_offs"),
    )
    candidates_df = _with_source_key(sizes_df).select(
        "source_key", "size", _sampling_hash(seed).alias("draw")
    )
    for fit_fraction in _PASS_FIT_FRACTIONS:
        underfilled_df = sources_df.filter(
            F.col("gap") > _TARGET_TOLERANCE * F.col("target")
        )
        if underfilled_df.isEmpty():
            break
        updated_df = sources_df.join(
            _run_sampling_pass(candidates_df, underfilled_df, fit_fraction),
            "source_key",
            "left",
        ).withColumns(
            {
                "gap": F.col("gap") - F.coalesce("filled", F.lit(0)),
                "cut_offs": F.array_compact(
                    F.array_append("cut_offs", F.col("cut_off"))
                ),
            }
        )
        sources_df = materialize(updated_df.drop("filled", "cut_off"))
    return MixPlan(sizes_df, sources_df.drop("gap"), seed)
