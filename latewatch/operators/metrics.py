"""Binary classification metrics for risk scores and predicted classes. Class 1 (late) is the positive class."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewatch.functions.basics import safe_divide
from latewatch.operators.frames import explode_variants
from latewatch.operators.joins import skew_aware_join
from latewatch.operators.ordered import PARTITION_ID, range_partition, running
from latewatch.sources.scratch import materialize

METRIC_NAMES = ("accuracy", "precision", "recall", "f1_score", "auc")

_BINS_PER_LOGIT = 128


def label_count_aggs() -> list[Column]:
    """Return aggregate expressions that count the `late` and `on_time` rows."""
    return [
        F.count_if(F.col("label") == 1).alias("late"),
        F.count_if(F.col("label") == 0).alias("on_time"),
    ]


def precision_recall_f1(tp: Column, fp: Column, fn: Column) -> list[Column]:
    """Return precision, recall and F1 columns. Each is 0 when its denominator is zero."""
    return [
        safe_divide(tp, tp + fp).alias("precision"),
        safe_divide(tp, tp + fn).alias("recall"),
        safe_divide(2 * tp, 2 * tp + fp + fn).alias("f1_score"),
    ]


def _concordant_pairs(ascending_window: Window) -> Column:
    """Count concordant pairs between a row's late orders and the on-time orders up to that row; ties count half."""
    cum_on_time = F.sum("on_time").over(
        ascending_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.col("late") * (cum_on_time - F.col("on_time") / 2)


def _concordant_pairs_across_partitions() -> Column:
    """Aggregate one row per partition to count pairs whose late order is in a higher partition than the on-time one."""

    def add_partition(acc: Column, counts: Column) -> Column:
        return F.array(acc[0] + counts["late"] * acc[1], acc[1] + counts["on_time"])

    sorted_counts = F.sort_array(
        F.collect_list(F.struct(PARTITION_ID, "late", "on_time"))
    )
    return F.aggregate(sorted_counts, F.array(F.lit(0.0), F.lit(0.0)), add_partition)[0]


def classification_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `n_orders`, `n_late`, the confusion matrix counts and the five `METRIC_NAMES` metrics per group.

    `scored` must have `label`, `risk_score` and `delay_risk`. The AUC is exact, counts ties as half and is null
    unless both labels are present. It is accumulated per range partition, so no task sorts an entire group.
    """
    is_flagged = F.col("delay_risk") == 1
    is_late = F.col("label") == 1
    score_counts = scored.groupBy(*by, "risk_score").agg(
        *label_count_aggs(),
        F.count_if(is_flagged & is_late).alias("tp"),
        F.count_if(is_flagged & ~is_late).alias("fp"),
    )
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("late", "on_time", "tp", "fp", "wins")
    ]
    per_partition = (
        range_partition(score_counts, [*by, "risk_score"])
        .withColumn(
            "wins",
            _concordant_pairs(
                Window.partitionBy(PARTITION_ID, *by).orderBy("risk_score")
            ),
        )
        .groupBy(PARTITION_ID, *by)
        .agg(*totals)
    )
    late, on_time, tp, fp = map(F.col, ("late", "on_time", "tp", "fp"))
    per_group = per_partition.groupBy(*by).agg(
        *totals, _concordant_pairs_across_partitions().alias("wins_across")
    )
    return per_group.select(
        *by,
        (late + on_time).alias("n_orders"),
        late.alias("n_late"),
        tp,
        fp,
        (late - tp).alias("fn"),
        (on_time - fp).alias("tn"),
        safe_divide(tp + on_time - fp, late + on_time).alias("accuracy"),
        *precision_recall_f1(tp, fp, late - tp),
        F.try_divide(
            F.col("wins") + F.col("wins_across"), late.cast("double") * on_time
        ).alias("auc"),
    )


def roc_points(scored: DataFrame) -> DataFrame:
    """Return one ROC and precision-recall point per distinct score, numbered from the highest score down."""
    score_counts = scored.groupBy(F.col("risk_score").alias("threshold")).agg(
        *label_count_aggs()
    )
    sums = {"points": F.lit(1), "late": F.col("late"), "on_time": F.col("on_time")}
    point_no, tp, fp = (
        F.col(f"{name}_total") - F.col(f"{name}_before") for name in sums
    )
    return running(score_counts, [], ["threshold"], sums).select(
        point_no.alias("point_no"),
        "threshold",
        tp.alias("tp"),
        fp.alias("fp"),
        F.try_divide(tp, "late_total").alias("true_positive_rate"),
        F.try_divide(fp, "on_time_total").alias("false_positive_rate"),
        (tp / (tp + fp)).alias("precision"),
    )


def bounded_auc(
    scored: DataFrame, by: Sequence[str], tolerance: float = 0.002
) -> DataFrame:
    """Compute `n_orders`, `n_late` and an `auc_estimate` with guaranteed bounds `auc_low` and `auc_high` per group.

    Scores are counted in fixed bins, which keeps the shuffle small, and only pairs within the same
    bin are ambiguous. If the bounds are wider than `tolerance` plus the weight of one minority-class
    order, the group's AUC is computed exactly instead.
    """
    score = F.col("risk_score")
    logit = F.log(score + 1e-12) - F.log(1 - score + 1e-12)
    bins = scored.groupBy(*by, F.floor(logit * _BINS_PER_LOGIT).alias("bin")).agg(
        *label_count_aggs(), (F.min(score) < F.max(score)).alias("is_mixed")
    )
    late, on_time = F.sum("late"), F.sum("on_time")
    total_pairs = late.cast("double") * on_time
    ambiguous_pairs = F.sum(
        F.col("is_mixed").cast("double") * F.col("late") * F.col("on_time")
    )
    estimates = materialize(
        bins.withColumn(
            "wins", _concordant_pairs(Window.partitionBy(*by).orderBy("bin"))
        )
        .groupBy(*by)
        .agg(
            (late + on_time).alias("n_orders"),
            late.alias("n_late"),
            F.try_divide(F.sum("wins"), total_pairs).alias("auc"),
            F.try_divide(ambiguous_pairs / 2, total_pairs).alias("doubt"),
            (
                ambiguous_pairs > tolerance * total_pairs + F.greatest(late, on_time)
            ).alias("is_too_wide"),
        )
    )
    imprecise_groups = estimates.filter("is_too_wide").select(
        F.struct(*by).alias("group")
    )
    if not imprecise_groups.isEmpty():
        exact = classification_metrics(
            scored.join(imprecise_groups, F.struct(*by) == F.col("group"), "left_semi"),
            by,
        )
        estimates = estimates.filter(~F.col("is_too_wide")).unionByName(
            exact.withColumn("doubt", F.lit(0.0)), allowMissingColumns=True
        )
    auc, max_error = F.col("auc"), F.col("doubt")
    bounds = [(auc - max_error).alias("auc_low"), (auc + max_error).alias("auc_high")]
    return estimates.select(
        *by, "n_orders", "n_late", auc.alias("auc_estimate"), *bounds
    )


def _with_placements(cells: DataFrame, scores: Sequence[str]) -> DataFrame:
    """Add `<score>_late` and `<score>_on_time`: the DeLong placement values of each row's late and on-time orders.

    An order's *placement value* is the fraction of opposite-class orders that the score ranks it correctly against.
    """
    late, on_time = F.col("late"), F.col("on_time")
    score_counts = (
        explode_variants(
            cells,
            [late, on_time],
            ({"side": i, "level": F.col(score)} for i, score in enumerate(scores)),
        )
        .groupBy("side", "level")
        .agg(F.sum(late).alias("late"), F.sum(on_time).alias("on_time"))
    )
    ranked = running(
        score_counts, ["side"], ["level"], sums={"late": late, "on_time": on_time}
    )
    result = cells
    for i, score in enumerate(scores):
        placements = ranked.filter(F.col("side") == i).select(
            F.col("level").alias(score),
            F.try_divide(F.col("on_time_before") + on_time / 2, "on_time_total").alias(
                f"{score}_late"
            ),
            (1 - F.try_divide(F.col("late_before") + late / 2, "late_total")).alias(
                f"{score}_on_time"
            ),
        )
        result = skew_aware_join(result, placements, [score], profile=cells)
    return result


def paired_auc_interval(
    scored: DataFrame, first: str, second: str, level: float = 0.95
) -> DataFrame:
    """Return one row with `n_orders`, both `<score>_auc` values and a confidence interval for `second` minus `first`.

    The variance is estimated from per-order differences in placement values, which gives the limit of a
    paired bootstrap without resampling (DeLong, DeLong and Clarke-Pearson, 1988).
    """

    def mean(value: Column, label: str) -> Column:
        return F.try_divide(F.sum(value * F.col(label)), F.sum(label))

    def class_variance(label: str) -> Column:
        gain = F.col(f"{second}_{label}") - F.col(f"{first}_{label}")
        return F.try_divide(
            F.abs(mean(gain * gain, label) - mean(gain, label) ** 2), F.sum(label)
        )

    first_auc, second_auc = (
        mean(F.col(f"{score}_late"), "late") for score in (first, second)
    )
    half_width = NormalDist().inv_cdf((1 + level) / 2) * F.sqrt(
        class_variance("late") + class_variance("on_time")
    )
    cells = materialize(scored.groupBy(first, second).agg(*label_count_aggs()))
    return _with_placements(cells, [first, second]).agg(
        F.coalesce(F.sum(F.col("late") + F.col("on_time")), F.lit(0)).alias("n_orders"),
        first_auc.alias(f"{first}_auc"),
        second_auc.alias(f"{second}_auc"),
        (second_auc - first_auc - half_width).alias("gain_low"),
        (second_auc - first_auc + half_width).alias("gain_high"),
    )
