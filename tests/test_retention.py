"""Test purging unused dimension members and erasing dormant customers' personal data."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from stallbook.mart.refresh import rebuild_mart, refresh_mart
from stallbook.mart.store import MartStore
from stallbook.plans.load import load_warehouse
from stallbook.plans.retention import (
    MEMBER_ARCHIVE,
    erase_dormant_customers,
    purge_unused_members,
)
from stallbook.schemas import CUSTOMER, FACT
from stallbook.sources.warehouse import WarehouseStore
from tests.comparison import assert_equals_rebuild
from tests.samples import (
    craftsman,
    customer,
    make_extracts,
    fact,
    feed_row,
    normalized_values,
    product,
    values,
    write_tables,
)

CUTOFF = date(2023, 1, 1)
CURRENT_LOAD_TIME = datetime(2025, 2, 1, 3)


@pytest.fixture
def store(spark, tmp_path):
    second_account = customer(1) | {"customer_id": 2}
    facts = [fact(1, "2023-01-01"), fact(2, "2022-01-01", customer_id=2)]
    facts += [fact(3, "2022-12-31", customer_id=3), fact(4, None, customer_id=3)]
    data_dir = write_tables(
        tmp_path / "data",
        d_craftsman=[craftsman()],
        d_product=[product()],
        d_customer=[customer(1), second_account, customer(3), customer(4)],
        f_order=facts,
    )
    return WarehouseStore.open(spark, str(tmp_path / "warehouse"), origin=data_dir)


def load_customer_order(store, customer_row):
    load_warehouse(
        make_extracts(store.spark, s1_orders=[feed_row(1, **customer_row)]),
        store,
        CURRENT_LOAD_TIME,
    )


def test_purged_member_is_archived_once_and_reloaded_with_new_id(spark, store):
    purge_unused_members(store)
    purge_unused_members(store)
    assert values(store.table(MEMBER_ARCHIVE).read(), "dimension", "member_id") == [
        ("customer", 4)
    ]
    assert spark.read.parquet(store.table(CUSTOMER).versions()[-1].path).count() == 3

    load_customer_order(WarehouseStore.open(spark, store.folder), customer(4))
    assert values(store.table(CUSTOMER).read())[-1][:2] == (5, "customer 4")


def test_erasure_removes_dormant_customer_pii_and_preserves_other_data(
    spark, store, tmp_path
):
    def collect_tables(erasure):
        tables = [*map(erasure.store.table, (CUSTOMER, FACT)), erasure.mart.rows]
        return [values(table.read()) for table in (*tables, erasure.mart.quarantine)]

    mart = MartStore(spark, str(tmp_path / "mart"))
    rebuild_mart(store.read(), mart, CURRENT_LOAD_TIME.date())

    erasure = erase_dormant_customers(store, mart, CUTOFF, str(tmp_path / "erased"))

    retained_values = (
        "customer 1",
        "1 Quay",
        "1990-01-01",
        "customer1@mail.example",
        "2023-01-01",
    )
    assert normalized_values(erasure.summary()) == [
        (1, *retained_values, False, 1, 1),
        (2, *retained_values, False, 1, 1),
        (3, None, None, None, None, "2022-12-31", True, 1, 0),
        (4, None, None, None, None, None, True, 0, 0),
    ]
    files = tmp_path.glob("erased/**/*.parquet")
    file_contents = str([pq.read_table(file).to_pylist() for file in files])
    assert (
        "customer1@" in file_contents
        and "customer3@" not in file_contents
        and "customer 3" not in file_contents
    )
    assert values(erasure.mart.rows.read()) == values(
        mart.rows.read().where("customer_id < 3")
    )
    assert_equals_rebuild(erasure.mart, erasure.store.read())

    second_erasure = erase_dormant_customers(
        erasure.store, erasure.mart, CUTOFF, str(tmp_path / "again")
    )
    assert collect_tables(second_erasure) == collect_tables(erasure)
    with pytest.raises(FileExistsError):
        erase_dormant_customers(store, mart, CUTOFF, store.folder)


def test_erased_mart_row_ids_are_not_reused(spark, store, tmp_path):
    mart = MartStore(spark, str(tmp_path / "mart"))
    rebuild_mart(store.read(), mart, CURRENT_LOAD_TIME.date())
    erasure = erase_dormant_customers(
        store, mart, CURRENT_LOAD_TIME.date(), str(tmp_path / "erased")
    )

    load_customer_order(erasure.store, customer(7))
    refresh_mart(erasure.store.read(), erasure.mart, CURRENT_LOAD_TIME.date())

    assert values(erasure.mart.rows.read(), "id", "customer_id") == [(4, 5)]
