"""Regression tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from latewatch.catalog import get_registered_jobs
from latewatch.operators import joins
from latewatch.operators.scoring import answer_requests, score_orders
from latewatch.plans.intake.rejections import count_rejections
from latewatch.sources.tables import Tables, repartition_for_parsing, table_path


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def steps(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_requests_are_validated_and_scored_without_a_shuffle(
    spark, small_dir, models, plan_of
):
    plan = plan_of(
        answer_requests(
            spark.read.parquet(table_path(small_dir, "scoring_requests")), models[:1]
        )
    )
    assert "Exchange" not in steps(plan)
    assert [operator for operator in steps(plan) if "Python" in operator] == [
        "ArrowEvalPython"
    ] * 2
    assert (plan.count("read_outsized("), plan.count("routed_trees(")) == (1, 1)


def test_payload_is_parsed_once_in_the_jvm_and_never_shuffled(
    spark, small_dir, plan_of
):
    plan = plan_of(
        count_rejections(spark.read.parquet(table_path(small_dir, "scoring_requests")))
    )
    assert plan.count("from_json(") == 1
    assert (
        steps(plan).count("ArrowEvalPython")
        == plan.count("read_outsized(CASE WHEN ((octet_length(payload")
        == 1
    )
    assert not any(
        "payload" in inputs for inputs in re.findall(r"\) Exchange\n(.*)", plan)
    )


def test_scan_is_repartitioned_only_when_it_has_too_few_partitions(spark):
    n_cores = spark.sparkContext.defaultParallelism
    single_partition_df, parallel_df = (
        spark.range(0, 100, numPartitions=n).toDF("intake_id") for n in (1, n_cores)
    )
    assert (
        repartition_for_parsing(single_partition_df).rdd.getNumPartitions() == n_cores
    )
    assert repartition_for_parsing(parallel_df) is parallel_df


def test_order_predicates_are_pushed_down_and_filter_does_not_duplicate_scoring_udf(
    spark, small_dir, models, plan_of
):
    scored_df = score_orders(Tables(spark, small_dir).orders, models[0])
    plan = plan_of(scored_df.filter("delay_risk = 1").select("order_id", "risk_score"))
    assert "GreaterThanOrEqual(order_qty,1)" in plan and "ordered_at" not in plan
    assert (steps(plan).count("ArrowEvalPython"), steps(plan).count("Exchange")) == (
        1,
        1,
    )


def test_unused_nested_prediction_fields_are_pruned(spark, small_dir, plan_of):
    schemas = re.findall(
        r"ReadSchema: (.*)",
        plan_of(get_registered_jobs()["score_distribution"](spark, small_dir)),
    )
    assert schemas and all(
        "prediction:struct<delay_risk:int,risk_score:double>" in schema
        for schema in schemas
    )


def test_top_orders_per_vendor_are_limited_before_the_shuffle(
    spark, small_dir, plan_of
):
    operators = steps(
        plan_of(get_registered_jobs()["top_risk_orders"](spark, small_dir))
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize(
    ("name", "n_scans"),
    [
        ("live_quality_by_revision", 1),
        ("runtime_parity_replay", 1),
        ("audit_completeness", 2),
    ],
)
def test_hot_keys_do_not_cause_extra_scans_of_large_tables(
    spark, small_dir, plan_of, monkeypatch, name, n_scans
):
    monkeypatch.setattr(joins, "_hot_key_hashes", lambda *_: [1, 2])
    dataframe_cls = type(spark.range(0))
    plans = []
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: plans.append(plan_of(df)) or original_checkpoint(df),
    )
    plans.append(plan_of(get_registered_jobs()[name](spark, small_dir)))
    scanned_tables = re.findall(
        r"^Location: .*/(\w+)\.parquet", "".join(plans), re.MULTILINE
    )
    assert (
        scanned_tables.count("audit_events"),
        scanned_tables.count("gateway_calls"),
    ) == (n_scans, n_scans)
    assert scanned_tables.count("order_history") <= 1


@pytest.mark.parametrize(
    "name",
    [
        "audit_completeness",
        "traffic_share_check",
        "check_model_features",
        "threshold_sweep",
    ],
)
def test_range_and_grid_lookups_avoid_cartesian_and_nested_loop_joins(
    spark, small_dir, plan_of, name
):
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        steps(plan_of(get_registered_jobs()[name](spark, small_dir)))
    )
