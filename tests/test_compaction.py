"""Tests for small-file compaction of closed date partitions and data skipping in event lookups."""

import shutil
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from latewatch.functions.basics import MAX_PUSHDOWN_VALUES
from latewatch.operators.joins import filter_by_keys
from latewatch.sources.filesystem import Location
from latewatch.sources.outputs import AuditStore, ScoringOutputs
from latewatch.sources.sinks import OutputTable
from latewatch.sources.tables import Tables
from latewatch.streaming.audit_ingest import (
    start_audit_append,
    summarize_storage_by_day,
)
from latewatch.streaming.scoring import start_scoring
from tests.support import (
    NOON,
    FileStreamSource,
    crash_after,
    request,
    count_scanned_rows,
    stump,
    make_table,
)

SCHEMA = "id int, value string, day date"
DAYS = [date(2025, 3, 10) + timedelta(days=n) for n in range(4)]


def make_batch(spark, batch_id, days=DAYS, n_rows=5):
    rows = [
        (1_000 * batch_id + 10 * day.day + i, f"é{i}", day)
        for day in days
        for i in range(n_rows)
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(params=["parquet", "json"])
def table(spark, tmp_path, request):
    """Return a table with two micro-batches, each with five rows in each of four date partitions."""
    table = OutputTable(spark, f"{tmp_path}/table", SCHEMA, "id", "day", request.param)
    for batch_id in range(2):
        table.add(make_batch(spark, batch_id), batch_id)
    return table


def contents(table):
    return sorted(table.read().collect())


def n_files(table):
    return [len(names) for names in table.files_by_day().values()]


def test_compacts_only_closed_partitions_with_new_files_and_replay_is_idempotent(
    spark, table
):
    rows = contents(table)
    files = table.files_by_day()
    assert table.compact() == DAYS[:2] and n_files(table) == [1, 1, 2, 2]
    compacted = table.files_by_day()
    assert [compacted[day] for day in DAYS[2:]] == [files[day] for day in DAYS[2:]]
    table.add(make_batch(spark, 1), 1)
    assert (
        table.compact() == []
        and table.files_by_day() == compacted
        and contents(table) == rows
    )

    late_df = make_batch(spark, 2, DAYS[:1], n_rows=10)
    table.add(late_df, 2)
    assert replace(table, rows_per_file=12).compact() == DAYS[:1] and n_files(
        table
    ) == [2, 1, 2, 2]
    assert table.files_by_day()[DAYS[1]] == compacted[DAYS[1]] and contents(
        table
    ) == sorted(rows + late_df.collect())
    assert not list(Path(table.path).glob("_rewrites/_*"))


@pytest.mark.parametrize("table", ["parquet"], indirect=True)
@pytest.mark.parametrize("then", ["compact", "add"])
def test_crash_during_compaction_commit_causes_no_data_loss_or_duplicates(
    spark, table, monkeypatch, then
):
    def delete_partition_and_crash(*_):
        shutil.rmtree(f"{table.path}/day={DAYS[0]}")
        raise RuntimeError("crashed in the commit")

    rows = contents(table)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(OutputTable, "_write_merged", delete_partition_and_crash)
        table.compact()
    assert contents(table) == rows and table.read(DAYS[:1]).count() == 10
    if then == "add":
        table.add(make_batch(spark, 2), 2)
        rows = sorted(rows + make_batch(spark, 2).collect())
    table.compact()
    assert sorted(
        spark.read.schema(SCHEMA).parquet(table.path).collect()
    ) == rows and n_files(table)[:2] == [1, 1]


@pytest.mark.parametrize("table", ["parquet"], indirect=True)
def test_null_and_out_of_range_dates_are_retained_and_do_not_close_partitions(
    spark, table
):
    invalid_days = F.explode(
        F.expr("array(make_date(10000, 1, 1), make_date(0, 1, 1), null)")
    )
    table.add(make_batch(spark, 2, DAYS[:1], 1).withColumn("day", invalid_days), 2)
    assert table.compact() == DAYS[:2] and table.read().count() == 43


def test_discard_rejects_paths_not_staged_by_current_run(spark, tmp_path):
    root = Location(spark, str(tmp_path))
    for location in (root, root / "_draft", root.draft() / ".."):
        with pytest.raises(PermissionError):
            location.discard()


def test_scoring_stream_is_exactly_once_when_crashing_after_compaction(
    spark, tmp_path, monkeypatch
):
    source = FileStreamSource(spark, tmp_path, "scoring_requests")
    output_dir = f"{tmp_path}/job"

    def run_stream(*records):
        source.send(*records)
        start_scoring(
            source.stream, stump(0.0, 0.0), output_dir, compact_every=2
        ).awaitTermination()

    run_stream(request(1), request(2, seconds=3 * 86_400))
    outputs = ScoringOutputs(spark, output_dir)
    initial_lines = {row.log_line for row in outputs.audit_lines().collect()}
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="crashed before the commit"
    ):
        crash_after(patch, ScoringOutputs, "compact")
        run_stream(request(3))
    run_stream(request(1), request(3))
    for sink in (outputs.predictions, outputs.audit_log):
        assert sorted(row.intake_id for row in sink.read().collect()) == [
            1,
            2,
            3,
        ] and n_files(sink) == [1, 1]
    assert initial_lines < {row.log_line for row in outputs.audit_lines().collect()}


def test_streaming_and_compaction_preserve_all_event_columns(
    spark, awkward_dir, tmp_path
):
    events = Tables(spark, awkward_dir).events.filter("event_id < 1000")
    source = FileStreamSource(spark, tmp_path, "audit_events")
    for batch_df in (
        events.filter("event_id % 3 > 0"),
        events.filter("event_id % 3 < 2"),
    ):
        batch_df.write.parquet(str(source.folder), mode="append")
        start_audit_append(
            source.stream, f"{tmp_path}/job", compact_every=1
        ).awaitTermination()
    store = AuditStore(spark, f"{tmp_path}/job")
    stored_df = store.events.read().select(*events.columns)
    assert sorted(map(str, stored_df.collect())) == sorted(
        set(map(str, events.collect()))
    )
    assert {
        (row.is_closed, row.n_files)
        for row in summarize_storage_by_day(store).collect()
    } == {(True, 1), (False, 2)}


def test_lookup_prunes_partitions_row_groups_and_pages(spark, tmp_path):
    store = AuditStore(spark, str(tmp_path))
    empty_df = make_table(spark, "audit_events", [])
    events = spark.range(240_000).select(
        F.col("id").alias("event_id"),
        F.md5(F.col("id").cast("string")).alias("request_id"),
        F.timestamp_seconds(int(NOON.timestamp()) + F.col("id") % 4 * 86_400).alias(
            "logged_at"
        ),
    )
    for batch_id in range(3):
        batch_df = events.filter(F.col("event_id") % 3 == batch_id)
        store.add_events(
            empty_df.unionByName(batch_df, allowMissingColumns=True), batch_id=batch_id
        )
    lookup_df = events.filter("event_id in (0, 12, 24)")
    ids = [row.request_id for row in lookup_df.collect()]

    def count_rows_read(keys_df):
        return count_scanned_rows(
            filter_by_keys(store.events.read(), keys_df, "request_id")
        )

    # Every file spans the full ID range, so a file can only be skipped by its Bloom filter.
    assert count_rows_read(lookup_df) <= 2 * 20_000
    store.compact()
    assert count_rows_read(lookup_df.filter("event_id = 0")) <= 2_000
    assert sorted(
        row.event_id for row in store.find([*ids, "", "absent"]).collect()
    ) == [0, 12, 24]
    assert (
        len(store.find(ids, DAYS[:1]).inputFiles()) == 1
        and store.find(ids, DAYS[1:]).collect() == []
    )


def test_filter_by_keys_returns_matching_rows_below_and_above_pushdown_limit(spark):
    keys = [
        "",
        "a'b\\",
        "é",
        "x" * 5_000,
        None,
        *map(str, range(MAX_PUSHDOWN_VALUES + 1)),
    ]
    df = spark.createDataFrame(
        [(i, key) for i, key in enumerate(keys)], "id int, key string"
    )
    for n_keys in (0, 3, 5, 400, len(keys)):
        keys_df = df.filter(
            f"id < {n_keys}" if n_keys != 400 else "id between 4 and 400"
        )
        expected = sorted(keys_df.dropna().collect())
        assert (
            sorted(filter_by_keys(df, keys_df.union(keys_df), "key").collect())
            == expected
        )
