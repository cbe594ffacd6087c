"""Tests for the individual rules of the warehouse load."""

import logging
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from stallbook.mart.refresh import rebuild_mart
from stallbook.mart.store import MartStore
from stallbook.plans import load as load_module
from stallbook.plans.load import WarehouseLoader, load_warehouse
from stallbook.plans.nightly import get_next_load_time, run_nightly
from stallbook.plans.queries import upsert_customer
from stallbook.plans.repair import (
    CUSTOMER_ID_MAP,
    merge_duplicate_customers,
    repair_customers,
)
from stallbook.schemas import (
    ACCEPTED_ORDERS,
    CUSTOMER,
    DIMENSIONS,
    FACT,
    PRODUCT,
    REJECTED_ORDERS,
    WAREHOUSE_TABLES,
)
from stallbook.sources.feeds import read_extracts
from stallbook.sources.queries import load_rejects
from stallbook.sources.tables import Table, read_table
from stallbook.sources.warehouse import WarehouseStore
from stallbook.statements import load_statement
from stallbook.streaming.queries import stream_customer_upsert
from tests.comparison import assert_equals_rebuild, assert_matches_sql
from tests.samples import (
    DEFAULT_LOAD_TIME,
    compact_and_vacuum,
    craftsman,
    customer,
    make_extracts,
    fact,
    feed_row,
    product,
    values,
    make_warehouse,
    write_tables,
)

FIRST_LOAD_TIME = datetime(2025, 2, 1, 3)
SECOND_LOAD_TIME = datetime(2025, 2, 2, 3)


@pytest.fixture
def store_with(spark, tmp_path):
    """Return a factory that seeds a warehouse with tables; omitted dimensions get one row each."""

    def open_store(**tables):
        defaults = dict(
            d_craftsman=[craftsman()], d_product=[product()], d_customer=[customer()]
        )
        return WarehouseStore.open(
            spark, write_tables(tmp_path / "warehouse", **defaults | tables)
        )

    return open_store


@pytest.fixture
def odd_store(spark, odd_dir, tmp_path):
    return WarehouseStore.open(spark, str(tmp_path / "warehouse"), origin=odd_dir)


def load(store, rows, load_time=FIRST_LOAD_TIME, changed_only=False):
    return load_warehouse(
        make_extracts(store.spark, s1_orders=rows), store, load_time, changed_only
    )


def collect_tables(store):
    specs = (*WAREHOUSE_TABLES, REJECTED_ORDERS)
    return {spec.name: values(store.table(spec).read()) for spec in specs}


def test_latest_order_sets_product_attributes_and_new_price_inserts_new_product(
    store_with,
):
    store = store_with()
    load(
        store,
        [
            feed_row(1, "2024-03-01", **product(type="soap")),
            feed_row(2, "2024-02-01", **product(type="woodwork")),
            feed_row(3, **product(price="12.00")),
        ],
    )
    updated, new = values(
        store.table(PRODUCT).read(), "product_id", "product_type", "load_dttm"
    )
    assert updated == (1, "soap", FIRST_LOAD_TIME)
    assert new[0] > 1 and new[1:] == ("toys", FIRST_LOAD_TIME)


def test_orders_with_same_fact_key_are_deduplicated_and_reported(store_with, caplog):
    store = store_with()
    rows = [
        feed_row(1),
        feed_row(2, "2024-01-01", "2024-01-09", "done"),
        feed_row(1),
        feed_row(3),
    ]
    with caplog.at_level(logging.INFO, "stallbook"):
        report = load(store, rows)
    assert values(store.table(FACT).read(), *FACT.attributes) == [
        (date(2024, 1, 9), "done")
    ]
    assert report.collapsed_rows == 2
    assert "2 feed rows collapsed" in caplog.text


def test_row_with_incomplete_key_is_quarantined_but_its_other_dimensions_load(
    store_with,
):
    store = store_with()
    load(store, [feed_row(1, None, **customer(2, email=None) | product(2))])
    rejected_df = store.table(REJECTED_ORDERS).read()
    assert values(rejected_df, "null_columns") == [
        ("customer_email,order_created_date",)
    ]
    assert [store.table(spec).read().count() for spec in (PRODUCT, CUSTOMER, FACT)] == [
        2,
        1,
        0,
    ]


def test_duplicate_key_resolves_to_smallest_id_and_all_duplicates_are_updated(
    store_with,
):
    duplicate = {**customer(), "customer_id": 5}
    store = store_with(
        d_customer=[duplicate, customer()],
        f_order=[fact(1), fact(2), fact(3, customer_id=5)],
    )
    load(store, [feed_row(9, status="delivery", customer_address="2 Row")])
    assert values(store.table(CUSTOMER).read(), "customer_address") == [("2 Row",)] * 2
    facts = values(store.table(FACT).read(), "order_id", "order_status")
    assert facts == [(1, "delivery"), (2, "delivery"), (3, "created")]


def test_new_dimension_row_skips_ids_referenced_by_orphaned_facts(store_with):
    store = store_with(f_order=[fact(40, customer_id=2)])
    load(store, [feed_row(1, **customer(7))])
    ((order_id, customer_id),) = values(
        store.read().orders(), "order_id", "customer_id"
    )
    assert order_id > 40 and customer_id > 2


@pytest.mark.parametrize("query", [upsert_customer, stream_customer_upsert])
def test_single_dimension_upsert_skips_ids_referenced_by_orphaned_facts(
    spark, tmp_path, query
):
    tables = {"d_customer": [customer()], "f_order": [fact(1, customer_id=2)]}
    data_dir = write_tables(tmp_path, s1_orders=[feed_row(1, **customer(7))], **tables)
    assert values(query(spark, data_dir), "customer_id") == [(1,), (3,)]


def test_merged_customer_id_is_never_reused(store_with):
    store = store_with(d_customer=[customer(), {**customer(), "customer_id": 2}])
    merge_duplicate_customers(*map(store.table, (CUSTOMER, FACT, CUSTOMER_ID_MAP)))
    compact_and_vacuum(store.table(CUSTOMER))
    load(WarehouseStore.open(store.spark, store.folder), [feed_row(1, **customer(7))])
    assert values(store.table(CUSTOMER).read(), "customer_id") == [(1,), (3,)]


def test_fact_scan_is_pruned_to_months_in_feed(
    store_with, monkeypatch, settings, capsys
):
    def capture_scan(stored, incoming, spec, changed_only):
        scans[spec] = stored
        return original_upsert_outcomes(stored, incoming, spec, changed_only)

    scans = {}
    original_upsert_outcomes = load_module.upsert_outcomes
    monkeypatch.setattr(load_module, "upsert_outcomes", capture_scan)
    store = store_with(
        f_order=[fact(month, f"2024-{month:02}-10") for month in range(1, 13)]
    )
    load(store, [feed_row(1, "2024-02-10"), feed_row(2, "2024-11-10")])

    assert values(scans[FACT], "order_id") == [(2,), (11,)]
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    scans[FACT].explain()
    assert (
        "PushedFilters: [Or(And(GreaterThanOrEqual(order_created_date"
        in capsys.readouterr().out
    )


def test_overwritten_values_are_logged_once_across_failures_and_reruns(
    store_with, monkeypatch
):
    def fail_on_fact_merge(table, *args):
        if table.spec == FACT:
            raise RuntimeError("stopped for the test")
        return original_merge(table, *args)

    store = store_with(f_order=[fact(1)])
    original_merge = Table.merge
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Table, "merge", fail_on_fact_merge)
        load(store, [feed_row(1, status="in progress", customer_address="2 Row")])
    for _ in range(2):
        load(
            store,
            [feed_row(1, status="delivery", customer_address="2 Row")],
            SECOND_LOAD_TIME,
        )
    assert values(store.change_log()) == [
        ("d_customer", 1, "customer_address", "1 Quay", "2 Row", FIRST_LOAD_TIME),
        ("f_order", 1, "order_status", "created", "delivery", SECOND_LOAD_TIME),
    ]


def test_changed_only_updates_load_time_only_for_changed_rows(store_with):
    store = store_with(
        f_order=[fact(1, status=None), fact(2, "2024-01-02", status=None)]
    )
    rows = [feed_row(1, status=None), feed_row(2, "2024-01-02")]
    load(store, rows, changed_only=True)
    load_times = values(store.table(FACT).read(), "order_id", "load_dttm")
    assert load_times == [(1, DEFAULT_LOAD_TIME), (2, FIRST_LOAD_TIME)]
    assert values(store.table(CUSTOMER).read(), "load_dttm") == [(DEFAULT_LOAD_TIME,)]

    before = collect_tables(store)
    load(store, rows, SECOND_LOAD_TIME, changed_only=True)
    assert collect_tables(store) == before


def test_interrupted_load_resumes_and_rerun_is_idempotent(spark, odd_dir, odd_store):
    extracts = read_extracts(spark, odd_dir)
    WarehouseLoader.stage(extracts, odd_store, FIRST_LOAD_TIME).merge_dimensions()
    partial_state = collect_tables(odd_store)
    assert partial_state[FACT.name] == values(read_table(spark, odd_dir, FACT))

    load_warehouse(extracts, odd_store, FIRST_LOAD_TIME)
    final_state = collect_tables(odd_store)
    for spec in DIMENSIONS:
        assert final_state[spec.name] == partial_state[spec.name]
        dim_df = odd_store.table(spec).read_with_actions(since=0)
        assert_matches_sql(
            dim_df, odd_dir, load_statement(f"upsert_{spec.member}"), [spec.id]
        )
    assert_matches_sql(
        odd_store.table(REJECTED_ORDERS).read(), odd_dir, load_statement("load_rejects")
    )

    load_warehouse(extracts, odd_store, FIRST_LOAD_TIME)
    assert collect_tables(odd_store) == final_state


def test_load_rejects_also_writes_accepted_rows(spark, odd_dir, tmp_path):
    load_rejects(spark, odd_dir, str(tmp_path))
    accepted_df = read_table(spark, str(tmp_path), ACCEPTED_ORDERS)
    assert_matches_sql(accepted_df, odd_dir, load_statement("accepted_orders"))


def test_next_load_time_is_later_than_all_stored_load_times(spark):
    warehouse = make_warehouse(
        spark, [fact(1)], products=[product(load_dttm=FIRST_LOAD_TIME)]
    )
    assert get_next_load_time(warehouse, SECOND_LOAD_TIME) == SECOND_LOAD_TIME
    assert get_next_load_time(warehouse, DEFAULT_LOAD_TIME) > FIRST_LOAD_TIME


@pytest.mark.parametrize("changed_only", [False, True])
def test_nightly_run_matches_full_mart_rebuild(
    spark, odd_dir, odd_store, tmp_path, changed_only
):
    mart = MartStore(spark, str(tmp_path / "mart"))
    rebuild_mart(odd_store.read(), mart, date(2025, 1, 2))
    before_df = mart.rows.read().withColumnRenamed("id", "earlier_id")
    run_nightly(
        read_extracts(spark, odd_dir), odd_store, mart, FIRST_LOAD_TIME, changed_only
    )

    assert_equals_rebuild(mart, odd_store.read())
    assert mart.mark() == FIRST_LOAD_TIME.date()
    joined_df = mart.rows.read().join(before_df, ["customer_id", "report_period"])
    assert joined_df.select(F.bool_and(F.col("id") == F.col("earlier_id"))).first()[0]


def test_customer_merge_remaps_facts_and_mart_rows_after_interruption(
    store_with, tmp_path
):
    newer = {**customer(address=None, load_dttm=FIRST_LOAD_TIME), "customer_id": 5}
    latest = {**customer(address="2 Row", load_dttm=FIRST_LOAD_TIME), "customer_id": 6}
    facts = [
        fact(1),
        fact(2, customer_id=5),
        fact(3, customer_id=6),
        fact(4, customer_id=99),
    ]
    store = store_with(d_customer=[customer(), newer, latest], f_order=facts)
    mart = MartStore(store.spark, str(tmp_path / "mart"))
    rebuild_mart(store.read(), mart, FIRST_LOAD_TIME.date())

    merge_duplicate_customers(*map(store.table, (CUSTOMER, FACT, CUSTOMER_ID_MAP)))
    repaired = collect_tables(store)
    assert values(store.table(CUSTOMER).read(), "customer_id", "customer_address") == [
        (1, "2 Row")
    ]
    assert values(store.table(FACT).read(), "customer_id") == [(1,), (1,), (1,), (99,)]

    repair_customers(store, mart)
    assert collect_tables(store) == repaired
    assert values(store.table(CUSTOMER_ID_MAP).read()) == [(5, 1), (6, 1)]
    assert values(mart.rows.read(), "customer_id", "count_order") == [(1, 3)]
    assert_equals_rebuild(mart, store.read())
