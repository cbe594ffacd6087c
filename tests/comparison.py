"""Assertions that compare Spark results with a DuckDB reference query or a full rebuild."""

from __future__ import annotations

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from stallbook.mart.constraints import check_constraints, split_valid
from stallbook.mart.rows import candidate_rows
from stallbook.mart.store import MartStore
from stallbook.operators.ids import require_unique_ids
from stallbook.sources.warehouse import Warehouse
from tests.samples import values


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _to_sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    table = table.select(columns).sort_by([(column, "ascending") for column in columns])
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_matches_sql(
    result_df: DataFrame, data_dir: str, sql: str, ignored_columns: Sequence[str] = ()
) -> None:
    """Assert that column names, types and rows match the result of ``sql``, in any order.

    ``ignored_columns`` are not compared. The first of them is an ID and must be unique and non-null.
    """
    actual, expected = result_df.toArrow(), run_sql(data_dir, sql)
    if ignored_columns:
        assert len(actual[ignored_columns[0]].drop_null().unique()) == actual.num_rows
        actual = actual.drop_columns(list(ignored_columns))
    assert {f.name: f.type for f in actual.schema} == {
        f.name: f.type for f in expected.schema
    }
    assert actual.num_rows == expected.num_rows, data_dir
    sort_columns = sorted(
        actual.column_names, key=lambda name: actual[name].type == pa.float64()
    )
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual, sort_columns), _to_sorted_rows(expected, sort_columns)
    ):
        if actual_row != expected_row and not all(
            map(_values_equal, actual_row, expected_row)
        ):
            assert dict(zip(sort_columns, actual_row)) == dict(
                zip(sort_columns, expected_row)
            ), data_dir


def assert_equals_rebuild(mart: MartStore, warehouse: Warehouse) -> None:
    """Assert that the mart and quarantine tables match a full rebuild and mart IDs are unique."""
    valid_df, invalid_df = split_valid(check_constraints(candidate_rows(warehouse)))
    for table, expected_df in ((mart.rows, valid_df), (mart.quarantine, invalid_df)):
        columns = [column for column in table.spec.columns if column != "id"]
        assert values(table.read(), *columns) == values(expected_df, *columns)
    require_unique_ids(mart.rows.read(), mart.rows.spec)
