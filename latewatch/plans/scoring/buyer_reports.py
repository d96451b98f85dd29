"""Delay risk reports by vendor, order and feature."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latewatch.catalog import job
from latewatch.features import FEATURE_NAMES
from latewatch.functions import trees
from latewatch.functions.risk import formula_margin, sigmoid
from latewatch.model import Model
from latewatch.operators.frames import explode_variants
from latewatch.operators.ordered import running
from latewatch.operators.orders import is_valid_order
from latewatch.operators.scoring import risk_summary_aggs, score_orders
from latewatch.sources.scratch import materialize
from latewatch.sources.tables import Tables


def score_by_formula(orders: DataFrame) -> DataFrame:
    """Compute each order's `delay_probability` with the fixed linear formula. Invalid orders get null."""
    probability = F.when(is_valid_order(), sigmoid(formula_margin()))
    return orders.select("order_id", probability.alias("delay_probability")).distinct()


@job
def delay_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every order with a fixed formula that needs no trained model."""
    return score_by_formula(Tables(spark, data_dir).orders)


def rank_vendors(orders: DataFrame, model: Model) -> DataFrame:
    """Rank vendors that have valid orders by their high-risk order count. Tied vendors share a `risk_rank`."""
    scored_df = score_orders(orders.filter(F.col("vendor_id").isNotNull()), model)
    vendor_stats_df = materialize(
        scored_df.groupBy("vendor_id").agg(
            F.count("*").alias("n_orders"), *risk_summary_aggs()
        )
    )
    # Rank and broadcast only the distinct counts: n orders produce at most sqrt(2n) + 1 of them.
    cumulative_counts_df = running(
        vendor_stats_df.groupBy("n_high_risk").count(),
        [],
        ["n_high_risk"],
        sums={"vendors": F.col("count")},
    )
    n_ranked_higher = F.col("vendors_total") - F.col("vendors_before") - F.col("count")
    ranks_df = cumulative_counts_df.select(
        "n_high_risk", (n_ranked_higher + 1).alias("risk_rank")
    )
    return vendor_stats_df.join(F.broadcast(ranks_df), "n_high_risk").select(
        *vendor_stats_df.columns, "risk_rank"
    )


@job
def vendor_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all vendors by their number of orders at high risk of delay."""
    tables = Tables(spark, data_dir)
    return rank_vendors(tables.orders, tables.model())


def find_riskiest_open_orders(
    orders: DataFrame, model: Model, top_n: int = 10
) -> DataFrame:
    """Return each vendor's `top_n` open high-risk orders by score, with the vendor's total count of such orders."""
    scored_df = score_orders(
        orders.filter(F.col("closed_at").isNull() & F.col("vendor_id").isNotNull()),
        model,
    )
    detail_cols = ["order_id", "risk_score", "days_until_due"]
    high_risk_df = materialize(
        scored_df.filter(F.col("delay_risk") == 1).select("vendor_id", *detail_cols)
    )
    # Spark applies the `row_number` limit in each task before the shuffle, so large vendors don't cause skew.
    rank = F.row_number().over(
        Window.partitionBy("vendor_id").orderBy(F.desc("risk_score"), "order_id")
    )
    return (
        high_risk_df.withColumn("risk_rank", rank)
        .filter(F.col("risk_rank") <= top_n)
        .join(
            high_risk_df.groupBy("vendor_id").agg(
                F.count("*").alias("n_open_high_risk")
            ),
            "vendor_id",
        )
        .select("vendor_id", "risk_rank", *detail_cols, "n_open_high_risk")
    )


@job
def top_risk_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each vendor's ten riskiest open orders for buyers to follow up on."""
    tables = Tables(spark, data_dir)
    return find_riskiest_open_orders(tables.orders, tables.model())


def explain_high_risk(orders: DataFrame, model: Model) -> DataFrame:
    """Return one row per high-risk order and feature, ranked by margin `contribution`, then `FEATURE_NAMES` order."""
    high_risk_df = score_orders(orders, model).filter(F.col("delay_risk") == 1)
    contribution_by_feature = {
        name: F.col("credits")[i] for i, name in enumerate(model.features)
    }
    contributions = [
        contribution_by_feature.get(name, F.lit(0.0)) for name in FEATURE_NAMES
    ]

    def build_explanation_columns(index: int) -> dict[str, Column]:
        name = FEATURE_NAMES[index]
        contribution = contributions[index]
        higher_rank_flags = [
            other >= contribution for other in contributions[:index]
        ] + [other > contribution for other in contributions[index + 1 :]]
        return {
            "feature_name": F.lit(name),
            "feature_value": F.col(name).cast("double"),
            "contribution": contribution,
            "driver_rank": 1 + sum(flag.cast("int") for flag in higher_rank_flags),
        }

    contributions_df = high_risk_df.withColumn(
        "credits", trees.feature_contributions(model)
    )
    return explode_variants(
        contributions_df,
        ["order_id"],
        map(build_explanation_columns, range(len(FEATURE_NAMES))),
    )


@job
def risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's positive or negative contribution to the risk of every high-risk order."""
    tables = Tables(spark, data_dir)
    return explain_high_risk(tables.orders, tables.model())
