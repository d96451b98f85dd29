"""Test helpers for building small tables, running SQL on them, and comparing results."""

import json
import math
from datetime import UTC, datetime, timedelta

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from latewatch.catalog import get_registered_jobs
from latewatch.definitions import (
    MEASURED_COLUMNS,
    JOBS_WITH_GENERATED_IDS,
    load_sql_definitions,
    with_shared_ctes,
)
from latewatch.model import Model
from latewatch.operators.frames import from_records
from latewatch.sources.sinks import format_options
from latewatch.sources.tables import SCHEMAS, TABLE_NAMES, table_path
from latewatch.streaming.runtime import read_file_stream
from latewatch.tree import Node, leaf_paths

NOON = datetime(2025, 3, 10, 12, tzinfo=UTC)

LOW_RISK_ORDER = {
    "order_qty": 40,
    "lead_time_days": 6.5,
    "vendor_reliability_score": 0.95,
    "days_until_due": 20.0,
    "historical_delay_rate": 0.05,
    "inventory_buffer_days": 9.0,
}
HIGH_RISK_ORDER = {
    "order_qty": 4800,
    "lead_time_days": 25.0,
    "vendor_reliability_score": 0.3,
    "days_until_due": 2.0,
    "historical_delay_rate": 0.7,
    "inventory_buffer_days": 0.5,
}


def stump(low_risk_margin, high_risk_margin, version="stump"):
    """Build a decision stump that splits orders of up to 1,000 units, such as `LOW_RISK_ORDER`, from larger ones."""
    tree = {
        0: Node(0.0, 0, 1_000.0, 1, 2),
        1: Node(low_risk_margin),
        2: Node(high_risk_margin),
    }
    return Model(0.0, 1.0, (tree,)).with_metadata(version=version)


# The NaN leaf is an injected fault: scoring fails for `HIGH_RISK_ORDER` and succeeds for `LOW_RISK_ORDER`.
FAULTY_MODEL = stump(-2.0, math.nan, "faulty")


def request(intake_id, features=LOW_RISK_ORDER, seconds=0, **fields):
    received_at = NOON + timedelta(seconds=seconds)
    return {
        "intake_id": intake_id,
        "received_at": received_at,
        "payload": json.dumps(features),
        **fields,
    }


def make_table(spark, name, records):
    return from_records(spark, records, SCHEMAS[name])


class FileStreamSource:
    """A streaming source backed by a directory that tests append to one file at a time."""

    def __init__(self, spark, folder, table, file_format="parquet"):
        self.spark = spark
        self.table = table
        self.folder = folder / table
        self.file_format = file_format
        self.folder.mkdir(parents=True)
        self.stream = read_file_stream(spark, table, str(self.folder), file_format)

    def send(self, *records):
        writer = (
            make_table(self.spark, self.table, records)
            .coalesce(1)
            .write.options(**format_options(self.file_format))
        )
        writer.save(str(self.folder), self.file_format, "append")


def crash_after(monkeypatch, target, method_name):
    original = getattr(target, method_name)

    def call_then_raise(*args):
        original(*args)
        raise RuntimeError("crashed before the commit")

    monkeypatch.setattr(target, method_name, call_then_raise)


def write_tables(source_dir, folder, **overrides):
    """Copy the tables from `source_dir` to `folder`, replacing the rows of any table named in `overrides`."""
    for name in TABLE_NAMES:
        table = pq.read_table(table_path(source_dir, name))
        if name in overrides:
            table = pa.Table.from_pylist(overrides[name], table.schema)
        pq.write_table(table, table_path(folder, name))
    return str(folder)


def run_sql(data_dir, statement, tables=TABLE_NAMES):
    with duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def run_query(data_dir, query):
    """Run a query with the shared CTEs and return the result as a pandas DataFrame."""
    return run_sql(data_dir, with_shared_ctes(query)).to_pandas()


def _plain(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sorted_rows(table):
    """Sort rows with floating-point columns as the last keys, so rounding errors are unlikely to affect the order."""
    rows = [
        [_plain(value) for value in record.values()] for record in table.to_pylist()
    ]
    key_indices = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema[i].type),
    )
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in key_indices]
    )


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that a DataFrame matches an Arrow table, ignoring row order."""
    assert actual.columns == expected.column_names
    actual_rows = _sorted_rows(actual.toArrow())
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_definition(spark, data_dir, name):
    """Assert that a job's output matches its SQL definition, and return the expected rows."""
    result = get_registered_jobs()[name](spark, data_dir)
    if name in JOBS_WITH_GENERATED_IDS:
        id_col = "source_id" if "source_id" in result.columns else "intake_id"
        is_generated = F.regexp_like(
            "request_id", F.format_string("^(req|check)-%d-", id_col)
        )
        assert result.where(F.col("request_id").isNull()).isEmpty()
        result = result.withColumn(
            "request_id", F.when(~is_generated, F.col("request_id"))
        )
    if name in MEASURED_COLUMNS:
        result = result.drop(MEASURED_COLUMNS[name])
    expected = run_sql(data_dir, load_sql_definitions()[name])
    assert_same_rows(result, expected)
    return expected


def traverse_tree(tree, values):
    """Traverse the tree with one order's feature values and return the leaf number."""
    node_no = 0
    while not (node := tree[node_no]).is_leaf:
        node_no = (
            node.left_no if values[node.feature_no] <= node.threshold else node.right_no
        )
    return node_no


def sigmoid(margins):
    return 1 / (1 + np.exp(-margins))


def reference_margins(model, orders):
    """Compute margins for a pandas DataFrame of orders, one row and one tree at a time."""
    rows = orders[list(model.features)].to_numpy(dtype=float).tolist()
    totals = [
        sum(tree[traverse_tree(tree, values)].node_value for tree in model.trees)
        for values in rows
    ]
    return model.base_margin + model.learning_rate * np.array(totals)


def find_leaf_numbers(model, tree, orders):
    return np.array(
        [
            traverse_tree(tree, values)
            for values in orders[list(model.features)].to_numpy(dtype=float).tolist()
        ]
    )


def assert_leaves_are_newton_steps(model, orders):
    labels = orders.label.to_numpy()
    assert model.base_margin == pytest.approx(
        math.log(labels.sum() / (1 - labels).sum())
    )
    margins = np.full(len(labels), model.base_margin)
    for tree in model.trees:
        p, leaves = sigmoid(margins), find_leaf_numbers(model, tree, orders)
        assert set(leaves) == set(leaf_paths(tree))
        for leaf_no in set(leaves):
            leaf_mask = leaves == leaf_no
            step = (labels - p)[leaf_mask].sum() / (p * (1 - p))[leaf_mask].sum()
            assert tree[leaf_no].node_value == pytest.approx(step, rel=1e-7, abs=1e-9)
            margins[leaf_mask] += model.learning_rate * tree[leaf_no].node_value
        assert tree[0].node_value == pytest.approx(
            np.mean([tree[leaf_no].node_value for leaf_no in leaves]), abs=1e-9
        )
    return margins


def pairwise_auc(scores, labels):
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0]
    return (
        float((positives > negatives).mean() + (positives == negatives).mean() / 2)
        if positives.size and negatives.size
        else None
    )


def count_scanned_rows(df):
    """Execute `df` and return the number of rows output by its file scans. The plan must not contain shuffles."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )
