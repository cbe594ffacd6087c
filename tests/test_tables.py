"""Test reads of versioned tables after each type of write and after a failed write."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stallbook.operators.merge import build_replacement_changes
from stallbook.schemas import BIGINT, TEXT, TableSpec, optional, required
from stallbook.sources import tables
from stallbook.sources.tables import Table, open_table, read_table
from tests.samples import compact_and_vacuum, values

NOTES = TableSpec("notes", required(id=BIGINT) + optional(text=TEXT), merge_key=("id",))
NOTES_WITH_IDS = replace(NOTES, ids=("id",))
JOURNAL = TableSpec("journal", NOTES.fields)


def notes(spark, *rows):
    return spark.createDataFrame(rows, "id long, text string")


def make_changes_df(spark, *rows):
    return spark.createDataFrame(rows, "id long, text string, action string")


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path), NOTES)
    table.replace(notes(spark, (1, "a"), (2, "b"), (3, "c")))
    return table


@pytest.fixture
def numbered(spark, tmp_path, table):
    """Open the ``table`` fixture's data with ``id`` declared as a surrogate key."""
    return Table(spark, str(tmp_path), NOTES_WITH_IDS)


def test_create_writes_empty_table_with_schema(spark, table):
    table.create()
    assert table.read().collect() == []
    assert spark.read.parquet(table.versions()[-1].path).dtypes == table.read().dtypes


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="notes"):
        read_table(spark, str(tmp_path), NOTES)


def test_merge_overrides_earlier_versions_and_writes_only_changes(spark, table):
    table.merge(
        make_changes_df(
            spark, (1, "x", "updated"), (2, None, "removed"), (4, "d", "inserted")
        )
    )
    table.merge(make_changes_df(spark, (1, "y", "updated"), (2, "again", "inserted")))
    assert values(table.read()) == [(1, "y"), (2, "again"), (3, "c"), (4, "d")]
    assert spark.read.parquet(table.versions()[-1].path).count() == 2


@pytest.mark.parametrize("max_broadcast", [0, 2, 100])
def test_broadcast_key_limit_does_not_affect_results(
    spark, numbered, monkeypatch, max_broadcast
):
    monkeypatch.setattr(tables, "TINY_PENDING_BYTES", 0)
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", max_broadcast)
    numbered.merge(
        make_changes_df(spark, (4, "d", "inserted"), (2**62, "e", "inserted"))
    )
    assert numbered.read().count() == 5
    numbered.merge(
        make_changes_df(
            spark, (1, "x", "updated"), (3, None, "removed"), (4, "f", "updated")
        )
    )
    numbered.merge(
        make_changes_df(spark, (1, "y", "updated"), (2**62, None, "removed"))
    )
    assert values(numbered.read_with_actions(since=1)) == [
        (1, "y", 1, "updated"),
        (2, "b", 2, "kept"),
        (4, "f", None, "inserted"),
    ]


def test_replacement_overwrites_all_rows_for_key(spark, table):
    table.merge(
        build_replacement_changes(spark.range(1, 3), notes(spark, (1, "x"), (1, "y")))
    )
    assert values(table.read()) == [(1, "x"), (1, "y"), (3, "c")]


def test_merge_into_new_table_ignores_deletes(spark, tmp_path):
    table = Table(spark, str(tmp_path), NOTES)
    table.merge(make_changes_df(spark, (1, "a", "updated"), (2, None, "removed")))
    assert values(table.read()) == [(1, "a")]


def test_actions_accumulate_across_merges_and_survive_compaction_and_vacuum(
    spark, numbered
):
    numbered.merge(make_changes_df(spark, (3, "before", "updated")))
    base_version = numbered.version()
    numbered.merge(make_changes_df(spark, (1, "x", "updated"), (4, "d", "inserted")))
    compact_and_vacuum(numbered)
    numbered.merge(make_changes_df(spark, (4, "e", "updated"), (2, None, "removed")))
    expected = [
        (1, "x", 1, "updated"),
        (3, "before", 3, "kept"),
        (4, "e", None, "inserted"),
    ]
    assert values(numbered.read_with_actions(base_version)) == expected
    compact_and_vacuum(numbered)
    assert values(numbered.read_with_actions(base_version)) == expected


def test_deleted_row_id_is_not_reused(spark, numbered, tmp_path):
    numbered.merge(make_changes_df(spark, (3, None, "removed")))
    assert numbered.last_id() == 3
    compact_and_vacuum(numbered)
    assert Table(spark, str(tmp_path), NOTES_WITH_IDS).last_id() == 3
    assert (
        open_table(
            spark, str(tmp_path / "copy"), NOTES_WITH_IDS, str(tmp_path)
        ).last_id()
        == 3
    )


@pytest.mark.parametrize("ids", [(4, 4), (4, None), (2, 4)])
def test_inserts_with_duplicate_null_or_existing_ids_are_not_committed(
    spark, numbered, ids
):
    with pytest.raises(ValueError, match="not free"):
        numbered.merge(
            make_changes_df(spark, *((row_id, "new", "inserted") for row_id in ids))
        )
    assert values(numbered.read()) == [(1, "a"), (2, "b"), (3, "c")]


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_expr = F.when(F.col("id") == 7, F.raise_error("executor lost")).otherwise(
        "half"
    )
    with pytest.raises(PySparkException, match="executor lost"):
        table.replace(spark.range(8, numPartitions=4).withColumn("text", failing_expr))
    assert table.read().count() == 3
    table.merge(make_changes_df(spark, (4, "d", "inserted")))
    assert table.read().count() == 4


def test_version_without_success_marker_is_ignored(spark, table):
    writer = notes(spark, (9, "half")).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.parquet(f"{table.path}/00000002-snapshot")
    assert table.read().count() == 3


def test_reads_have_snapshot_isolation(spark, table):
    original_df = table.read()
    table.replace(original_df.where("id = 1"))
    assert (original_df.count(), table.read().count()) == (3, 1)


def test_tagged_write_is_idempotent(spark, tmp_path):
    journal = Table(spark, str(tmp_path), JOURNAL)
    for tag in ("batch1", "batch1", "batch2"):
        journal.append(notes(spark, (1, tag)), tag)
    journal.compact()
    journal.append(notes(spark, (1, "batch2")), "batch2")
    assert values(journal.read()) == [(1, "batch1"), (1, "batch2")]
    assert journal.versions()[-1].tag == "batch2"


@pytest.mark.parametrize("limit", ["MAX_PENDING_MERGES", "SMALL_PENDING_BYTES"])
def test_merges_over_count_or_size_limit_trigger_compaction(
    spark, table, monkeypatch, limit
):
    monkeypatch.setattr(tables, limit, 0)
    table.merge(make_changes_df(spark, (1, "x", "updated")))
    snapshot_df = spark.read.parquet(table.versions()[-1].path)
    assert values(snapshot_df) == values(table.read()) == [(1, "x"), (2, "b"), (3, "c")]
    assert [Path(path).name for path in table.superseded()] == [
        "00000001-snapshot",
        "00000002-merge",
    ]


def test_compaction_range_partitions_files_by_clustering_key(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    table = Table(spark, str(tmp_path), replace(NOTES, clustered_by=("text",)))
    table.merge(
        spark.range(900).selectExpr(
            "id", "string(id % 90) AS text", "'updated' AS action"
        )
    )
    table.compact()
    file_stats_df = (
        table.read().groupBy("_metadata.file_path").agg(F.min("text"), F.max("text"))
    )
    bounds = [
        bound
        for file_range in values(file_stats_df, "min(text)", "max(text)")
        for bound in file_range
    ]
    assert len(bounds) > 2 and bounds == sorted(bounds)


def test_open_table_shallow_clones_origin_without_modifying_it(spark, tmp_path):
    origin_dir = str(tmp_path / "origin")
    clone_dir = tmp_path / "own"
    notes(spark, (1, "a")).write.parquet(f"{origin_dir}/notes.parquet")
    table = open_table(spark, str(clone_dir), NOTES, origin_dir)
    assert not list(clone_dir.rglob("*.parquet"))
    table.merge(make_changes_df(spark, (1, "x", "updated")))
    assert values(open_table(spark, str(clone_dir), NOTES, origin_dir).read()) == [
        (1, "x")
    ]
    assert values(read_table(spark, origin_dir, NOTES)) == [(1, "a")]


def test_open_table_includes_pending_merges_from_origin(spark, table, tmp_path):
    table.merge(make_changes_df(spark, (1, None, "removed")))
    clone = open_table(spark, str(tmp_path / "own"), NOTES, str(tmp_path))
    assert values(clone.read()) == [(2, "b"), (3, "c")]


def test_appends_over_count_limit_trigger_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PENDING_MERGES", 1)
    journal = Table(spark, str(tmp_path), JOURNAL)
    for row_id in range(3):
        journal.append(notes(spark, (row_id, "a")))
    assert values(spark.read.parquet(journal.versions()[-1].path), "id") == [
        (0,),
        (1,),
        (2,),
    ]


def test_rejects_append_to_keyed_table_and_merge_into_append_only_table(
    spark, table, tmp_path
):
    with pytest.raises(ValueError, match="merge into it"):
        table.append(notes(spark))
    with pytest.raises(ValueError, match="append to it"):
        Table(spark, str(tmp_path), JOURNAL).merge(make_changes_df(spark))
