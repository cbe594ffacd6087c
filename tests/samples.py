"""Builders for small test tables. All names, addresses and emails are synthetic."""

from __future__ import annotations

import random
import shutil
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from stallbook.schemas import (
    CRAFTSMAN,
    CUSTOMER,
    FACT,
    PRODUCT,
    STATUS_LOG,
    WAREHOUSE_TABLES,
    TableSpec,
)
from stallbook.sources.feeds import SOURCES, Extracts
from stallbook.sources.tables import Table
from stallbook.sources.warehouse import Warehouse

SOURCE_TABLES = tuple(spec for source in SOURCES for spec in source.tables)
TABLES = (*SOURCE_TABLES, *WAREHOUSE_TABLES, STATUS_LOG)

DEFAULT_LOAD_TIME = datetime(2024, 1, 2, 2)


def _member_row(dimension: str, member_id: int | None, attributes: dict) -> dict:
    load_time = attributes.pop("load_dttm", DEFAULT_LOAD_TIME)
    columns = {
        f"{dimension}_{name}": value
        for name, value in {"id": member_id, **attributes}.items()
    }
    return {**columns, "load_dttm": load_time}


def _person_row(dimension: str, member_id: int | None, changes: dict) -> dict:
    defaults = {
        "name": f"{dimension} {member_id}",
        "address": "1 Quay",
        "birthday": date(1990, 1, 1),
        "email": f"{dimension}{member_id}@mail.example",
    }
    return _member_row(dimension, member_id, {**defaults, **changes})


def craftsman(member_id: int | None = 1, **changes) -> dict:
    return _person_row("craftsman", member_id, changes)


def customer(member_id: int | None = 1, **changes) -> dict:
    return _person_row("customer", member_id, changes)


def product(member_id: int | None = 1, price: str | None = "10.00", **changes) -> dict:
    defaults = {"name": f"product {member_id}", "description": "plain", "type": "toys"}
    return _member_row(
        "product", member_id, {**defaults, "price": price and Decimal(price), **changes}
    )


def fact(
    order_id: int | None,
    created: str | None = "2024-01-01",
    completed: str | None = None,
    status: str | None = "created",
    **changes,
) -> dict:
    return {
        "order_id": order_id,
        "product_id": 1,
        "craftsman_id": 1,
        "customer_id": 1,
        "order_created_date": created and date.fromisoformat(created),
        "order_completion_date": completed and date.fromisoformat(completed),
        "order_status": status,
        "load_dttm": DEFAULT_LOAD_TIME,
        **changes,
    }


def feed_row(*order, **changes) -> dict:
    """Build a :func:`fact` row denormalized with the default craftsman, product and customer."""
    return {**craftsman(), **product(), **customer(), **fact(*order, **changes)}


def make_arrow_table(spec: TableSpec, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spec.schema.toNullable()))


def make_df(spark: SparkSession, spec: TableSpec, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.schema.toNullable())


def make_extracts(spark: SparkSession, **rows_by_table: list[dict]) -> Extracts:
    """Build the eight source tables. Omitted tables are empty."""
    return {
        spec.name: make_df(spark, spec, rows_by_table.get(spec.name, []))
        for spec in SOURCE_TABLES
    }


def make_warehouse(
    spark: SparkSession,
    facts: list[dict],
    craftsmen: list[dict] | None = None,
    products: list[dict] | None = None,
    customers: list[dict] | None = None,
) -> Warehouse:
    """Build a warehouse. Each omitted or empty dimension gets one default member."""
    members = {
        CRAFTSMAN: craftsmen or [craftsman()],
        PRODUCT: products or [product()],
        CUSTOMER: customers or [customer()],
    }
    dimensions = {spec: make_df(spark, spec, rows) for spec, rows in members.items()}
    return Warehouse(make_df(spark, FACT, facts), dimensions)


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write all tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for spec in TABLES:
        pq.write_table(
            make_arrow_table(spec, rows_by_table.get(spec.name, [])),
            folder / f"{spec.name}.parquet",
        )
    return str(folder)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def normalized_values(df: DataFrame) -> list[tuple]:
    """Return :func:`values` with string dates and six-decimal floats, to simplify assertions."""

    def normalize(value):
        if isinstance(value, Decimal | float):
            return round(float(value), 6)
        return str(value) if isinstance(value, date) else value

    return [tuple(map(normalize, row)) for row in values(df)]


def compact_and_vacuum(table: Table) -> None:
    """Compact a test table and delete superseded versions, leaving only its latest rows."""
    table.compact()
    for folder in table.superseded():
        shutil.rmtree(folder.removeprefix("file:"))


def _parse_dates(*iso_dates: str) -> list[date]:
    return [date.fromisoformat(iso_date) for iso_date in iso_dates]


# Low cardinality per column type forces duplicate keys and tied counts. The names include one
# accent in two Unicode normalization forms, and two characters whose order is reversed in UTF-16.
_EDGE_CASE_VALUES = {
    "name": ["Zoë", "Zoe\u0308", " zoë", "Zo", "", "Zo\uff5e", "Zo\U0001f381"],
    "email": ["a@mail.example", "A@mail.example ", "b@mail.example", ""],
    "address": ['1 Quay, "up"\nstairs', "2 Row", "", "\uff5e", "\U0001f381"],
    "birthday": _parse_dates("1900-01-01", "1989-03-01", "2000-02-29", "2024-12-30"),
    "description": ["", "oak", "oak "],
    "type": ["toys", "Toys", "décor", "", "\uff5e", "\U0001f381"],
    "price": list(
        map(Decimal, ("0", "-0.05", "0.05", "0.10", "19.95", "9999999999999.99"))
    ),
    "status": [
        "created",
        "in progress",
        "delivery",
        "done",
        "done",
        "Done",
        "done ",
        "cancelled",
    ],
    "date": _parse_dates(
        *(
            "2021-12-31",
            "2024-02-29",
            "2024-03-01",
            "2024-06-30",
            "2024-07-01",
            "2024-09-30",
        ),
        *(
            "2024-11-30",
            "2024-12-07",
            "2024-12-15",
            "2024-12-31",
            "2025-01-01",
            "2025-02-28",
        ),
    ),
    "dttm": [
        *[DEFAULT_LOAD_TIME] * 9,
        datetime(2024, 10, 1),
        datetime(2024, 11, 5, 2),
        datetime(2024, 12, 25),
        datetime(2024, 12, 25, microsecond=1),
        datetime(2025, 1, 1, 2),
    ],
}


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random rows for all tables from a small pool of edge-case values."""
    rng = random.Random(seed)
    stored_ids = [-3, 0, *range(1, 24), 2**53 + 1]

    def generate_value(column: str, ids: list[int], nullable: bool):
        if nullable and rng.random() < 0.08:
            return None
        suffix = column.rsplit("_", 1)[1]
        return rng.choice(ids if suffix == "id" else _EDGE_CASE_VALUES[suffix])

    def generate_row(spec: TableSpec, ids: list[int]) -> dict:
        return {
            field.name: generate_value(field.name, ids, field.nullable)
            for field in spec.fields
        }

    members = {
        spec: {
            member_id: {**generate_row(spec, [0]), spec.id: member_id}
            for member_id in stored_ids
        }
        for spec in (CRAFTSMAN, PRODUCT, CUSTOMER)
    }
    facts = [generate_row(FACT, [*stored_ids, 2**53 + 2]) for _ in range(150)]
    facts = [
        {**fact_row, "order_id": 3 * n}
        for n, fact_row in enumerate(facts + rng.sample(facts, 30))
    ]
    # One customer is new since the last refresh, and another has only undated orders.
    for fact_row in facts:
        if fact_row["customer_id"] == 1:
            fact_row["load_dttm"] = datetime(2025, 1, 1, 2)
        if fact_row["customer_id"] == 2:
            fact_row["order_created_date"] = None

    tables = {spec.name: list(rows.values()) for spec, rows in members.items()}
    tables[FACT.name] = facts
    for spec in SOURCE_TABLES:
        rows = [
            generate_row(spec, list(range(6)))
            for _ in range(8 if spec.business_key else 60)
        ]
        tables[spec.name] = rows + rng.sample(rows, 4)
    # Source 1 also resends existing orders, some with a different status.
    for fact_row in rng.choices(facts, k=120):
        resent_order = {
            **fact_row,
            "order_status": generate_value("order_status", [], nullable=True),
        }
        for spec, rows in members.items():
            resent_order.update(rows.get(fact_row[spec.id], {}))
        tables["s1_orders"].append(resent_order)
    tables[STATUS_LOG.name] = [
        generate_row(STATUS_LOG, list(range(25))) for _ in range(150)
    ]
    return tables
