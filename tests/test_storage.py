"""Tests for the model store and output tables: round trips, idempotency and interrupted writes."""

import re
import shutil
from dataclasses import replace
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from latewatch.classifiers.base import BrokenModelError
from latewatch.sources.keyed_table import KeyedTable
from latewatch.sources.model_store import (
    ModelNotFoundError,
    load_model,
    roll_back_model,
    save_model,
    resolve_serving_model,
)
from latewatch.sources.request_files import read_request_files, write_request_files
from latewatch.sources.scratch import get_checkpoint_dir
from latewatch.sources.sinks import OutputTable
from latewatch.sources.tables import Tables
from tests.support import assert_same_rows

SCHEMA = "id int, value string, day date"
MONDAY = date(2025, 3, 10)
TUESDAY = date(2025, 3, 11)


def contents(table):
    return sorted((row.id, row.value) for row in table.read().collect())


def get_scanned_runs(df):
    return {re.search(r"(\d+/\d+)/part", path)[1] for path in df.inputFiles()}


def test_stored_models_round_trip(spark, small_dir, tmp_path):
    for model in Tables(spark, small_dir).all_models().values():
        save_model(spark, model, str(tmp_path))
        assert load_model(spark, str(tmp_path)) == model


def test_model_without_metadata_replaces_model_with_metadata(spark, models, tmp_path):
    save_model(spark, models[1], str(tmp_path))
    for _ in range(2):
        save_model(spark, replace(models[0], metadata=None), str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert (loaded.version, loaded.features) == ("unknown", models[0].features)
    assert len(list(tmp_path.glob("model-*"))) == 2


def test_rollback_restores_named_version_and_is_idempotent(spark, models, tmp_path):
    path = str(tmp_path)
    versions = {name: models[0].with_metadata(version=name) for name in "123"}
    for model in versions.values():
        save_model(spark, model, path)
    for name, n_files in [("2", 4), ("2", 4), ("1", 5), ("3", 6), ("3", 6)]:
        assert (
            roll_back_model(spark, path, name)
            == load_model(spark, path)
            == versions[name]
        )
        assert len(list(tmp_path.glob("model-*"))) == n_files
    assert sum("nodes" in file.read_text() for file in tmp_path.glob("model-*")) == 3
    with pytest.raises(ModelNotFoundError, match="'4'"):
        roll_back_model(spark, path, "4")


def test_loading_broken_model_raises(spark, models, tmp_path):
    save_model(spark, models[0], str(tmp_path), "sound")
    save_model(spark, replace(models[0], base_margin=float("nan")), str(tmp_path))
    with pytest.raises(BrokenModelError, match="base_margin"):
        load_model(spark, str(tmp_path))
    assert roll_back_model(spark, str(tmp_path), "sound") == models[0]


def test_missing_model_error_includes_path(spark, small_dir, tmp_path):
    with pytest.raises(ModelNotFoundError, match="nowhere"):
        load_model(spark, f"{tmp_path}/nowhere")
    with pytest.raises(ModelNotFoundError, match="model/nowhere"):
        Tables(spark, small_dir).model("model/nowhere")


def test_serving_model_precedence_is_argument_then_env_var_then_default(
    spark, small_dir, models, tmp_path, monkeypatch
):
    registry = Tables(spark, small_dir).registry
    save_model(spark, models[0].with_metadata(version="from a folder"), str(tmp_path))
    assert resolve_serving_model(spark, registry=registry) == models[0]
    monkeypatch.setenv("MODEL_PATH", "model/candidate")
    assert resolve_serving_model(spark, registry=registry) == models[1]
    assert (
        resolve_serving_model(spark, str(tmp_path), registry).version == "from a folder"
    )
    monkeypatch.setenv("MODEL_VERSION", "")
    overridden = resolve_serving_model(spark, registry=registry)
    assert (overridden.version, overridden.features) == ("", models[1].features)


def test_request_files_round_trip(spark, awkward_dir, tmp_path):
    requests = Tables(spark, awkward_dir).requests
    write_request_files(requests, f"{tmp_path}/files")
    assert_same_rows(read_request_files(spark, f"{tmp_path}/files"), requests.toArrow())


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_output_table_add_is_idempotent(spark, tmp_path, file_format):
    table = OutputTable(spark, f"{tmp_path}/table", SCHEMA, "id", "day", file_format)
    assert contents(table) == []
    table.add(spark.createDataFrame([(1, "first", MONDAY)], SCHEMA))
    for _ in range(2):
        table.add(
            spark.createDataFrame(
                [(1, "again", MONDAY), (2, "late", MONDAY), (3, "new", TUESDAY)], SCHEMA
            )
        )
    assert contents(table) == [(1, "first"), (2, "late"), (3, "new")]


def test_add_does_not_commit_temporary_files_from_crashed_write(spark, tmp_path):
    df = spark.createDataFrame([(1, "once", MONDAY)], SCHEMA)
    df.write.partitionBy("day").parquet(f"{tmp_path}/crashed")
    shutil.copytree(
        tmp_path / "crashed", tmp_path / "table/_temporary/0/task_1_0001_m_000000"
    )
    table = OutputTable(spark, f"{tmp_path}/table", SCHEMA, "id", "day")
    table.add(df)
    assert contents(table) == [(1, "once")]


def test_keyed_table_keeps_latest_row_per_key_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id int, value string", ["id"], compact_after=2
    )
    assert contents(table) == []
    for load_no in range(4):
        table.upsert(
            spark.createDataFrame(
                [(0, str(9 - load_no)), (load_no + 1, "new")], table.schema
            ),
            load_no,
        )
    table.upsert(spark.createDataFrame([(0, "replayed")], table.schema), 3)
    assert contents(table) == [(0, "6"), (1, "new"), (2, "new"), (3, "new"), (4, "new")]
    assert get_scanned_runs(table.read()) == {"0/3"}
    assert table.merged_folders() == [
        f"{tmp_path}/{run}" for run in ("0/0", "1/1", "2/3", "3/3")
    ]
    assert sorted(table.read(before=1).collect()) == [(0, "9"), (1, "new")]
    with pytest.raises(ValueError, match="lacks load 4"):
        table.upsert(table.read(), 5)


def test_compaction_rewrites_only_recent_loads_and_drops_deleted_keys(spark, tmp_path):
    schema = "id int, day int, removed int"
    table = KeyedTable(
        spark,
        str(tmp_path),
        schema,
        ["id"],
        compact_after=2,
        partition="day",
        removes_since="removed",
    )
    loads = [
        [(0, 0, None)],
        [(1, 1, None)],
        [(2, 2, None)],
        [],
        [(4, 4, None), (5, 4, None)],
        [(0, 0, 0), (4, 4, 4)],
    ]
    for load in loads:
        table.upsert(spark.createDataFrame(load, schema))
    assert sorted(table.read().collect()) == [(1, 1), (2, 2), (5, 4)]
    assert get_scanned_runs(table.read()) == {"0/3", "4/5"}
    assert sorted(
        row.id for row in spark.read.parquet(f"{tmp_path}/4/5").collect()
    ) == [0, 5]
    assert (table.read([4, 9]).collect(), get_scanned_runs(table.read([4, 9]))) == (
        [(5, 4)],
        {"4/5"},
    )


def test_upsert_keeps_newer_row_and_can_be_retried_after_failure(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], precedence=["day"])
    table.upsert(spark.createDataFrame([(1, "newer", TUESDAY)], SCHEMA))
    updates = spark.createDataFrame(
        [(1, "older", MONDAY), (2, "other", MONDAY)], SCHEMA
    )
    with pytest.raises(Exception, match="interrupted"):
        table.upsert(
            updates.withColumn(
                "value",
                F.when(F.col("id") == 1, F.raise_error("interrupted")).otherwise(
                    "half"
                ),
            )
        )
    assert contents(table) == [(1, "newer")]
    table.upsert(updates)
    assert contents(table) == [(1, "newer"), (2, "other")]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_dir_is_required_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
