"""Tests for the CLI commands, in the order a team would first run them."""

import pytest

from stallbook import command_line
from stallbook.mart.store import MartStore
from stallbook.sources.warehouse import Warehouse
from stallbook.statements import load_statement
from tests.comparison import assert_equals_rebuild, assert_matches_sql
from tests.samples import values


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda _name: spark)
    return lambda *args: command_line.main([str(arg) for arg in args])


def test_warehouse_and_mart_lifecycle_end_to_end(
    spark, run, small_dir, tmp_path, capsys
):
    warehouse_args = ["--warehouse", tmp_path / "warehouse"]
    mart_args = ["--mart", tmp_path / "mart"]
    run("create-warehouse", *warehouse_args)
    run("create-mart", *mart_args)
    run(
        "nightly",
        "--extracts",
        small_dir,
        *warehouse_args,
        *mart_args,
        "--now",
        "2025-01-31T22:00-05:00",
    )
    assert "increment datamart" in capsys.readouterr().out

    mart_store = MartStore(spark, str(tmp_path / "mart"))
    rows = values(mart_store.rows.read())
    assert rows and str(mart_store.mark()) == "2025-02-01"

    run("load", "--extracts", small_dir, *warehouse_args, "--changed-only")
    run("refresh", *warehouse_args, *mart_args)
    run("merge-customers", *warehouse_args, *mart_args)
    run("purge-members", *warehouse_args)
    run("compact", *warehouse_args, *mart_args)
    assert "f_order/00000002-merge" in capsys.readouterr().out
    assert values(spark.read.parquet(mart_store.rows.versions()[-1].path)) == rows
    assert_equals_rebuild(
        mart_store, Warehouse.read(spark, str(tmp_path / "warehouse"))
    )

    run(
        "erase-dormant",
        *warehouse_args,
        *mart_args,
        "--cutoff",
        "2025-01-15",
        "--output",
        tmp_path / "new",
    )
    assert (
        set()
        < set(values(MartStore(spark, str(tmp_path / "new")).rows.read()))
        < set(rows)
    )


def test_strict_rebuild_fails_on_constraint_violation(run, odd_dir, tmp_path):
    with pytest.raises(SystemExit, match="constraints are broken"):
        run("rebuild", "--warehouse", odd_dir, "--mart", tmp_path, "--strict")
    assert not list(tmp_path.iterdir())


def test_query_output_is_written_under_query_name(spark, run, small_dir, tmp_path):
    run("query", "source_overlap", "--data", small_dir, "--output", tmp_path)
    output_df = spark.read.parquet(f"{tmp_path}/source_overlap/00000001-snapshot")
    assert_matches_sql(output_df, small_dir, load_statement("source_overlap"))


def test_stream_resumes_from_output_folder(run, small_dir, tmp_path):
    for _ in range(2):
        run("query", "stream_daily_revenue", "--data", small_dir, "--output", tmp_path)
    run("compact-streams", "--output", tmp_path)
    version_names = [path.name for path in tmp_path.glob("daily_revenue/*")]
    assert version_names == ["00000001-snapshot-revenue0"]
