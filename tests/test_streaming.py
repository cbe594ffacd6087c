"""Streams give the same result however their rows are batched, ordered or interrupted."""

import os
import random
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stallbook.schemas import CUSTOMER, FACT, MART, S1_ORDERS, STATUS_LOG
from stallbook.sources.tables import Table, read_table
from stallbook.statements import expand_references, load_statement
from stallbook.streaming import ingest, queries, tallies
from stallbook.streaming.alerts import ORDER_ALERTS, StalledOrderWatch
from stallbook.streaming.runner import StreamRunner, read_stream
from stallbook.streaming.upserts import DEFERRED_ORDERS
from tests.comparison import assert_matches_sql
from tests.samples import (
    TABLES,
    make_arrow_table,
    compact_and_vacuum,
    craftsman,
    customer,
    fact,
    feed_row,
    make_edge_case_tables,
    normalized_values,
    product,
    values,
    write_tables,
)

SPECS = {spec.name: spec for spec in TABLES}

# Each job, the tables that it reads as streams, and the table to whose rows it gives ids.
JOBS = [
    (queries.stream_order_ingest, ["s1_orders"], None),
    (queries.stream_order_catalogue_join, ["s2_orders", "s2_products"], None),
    (queries.stream_customer_upsert, ["s1_orders"], CUSTOMER),
    (queries.stream_fact_upsert, ["s1_orders"], FACT),
    (queries.stream_mart_refresh, ["f_order"], MART),
    (queries.stream_status_counts, ["s3_orders"], None),
    (queries.stream_daily_revenue, ["f_order"], None),
    (queries.stream_customer_order_bursts, ["f_order"], None),
    (queries.stream_status_log_alerts, ["s1_status_log"], None),
]


class LandingZone:
    """A folder in which the files of tables arrive, and one for a job's output."""

    def __init__(self, folder):
        self.folder = folder / "landing"
        self.paths = (str(self.folder), str(folder / "output"))

    def deliver(self, table, rows, day=None):
        files = self.folder / f"{table}.parquet"
        files.mkdir(parents=True, exist_ok=True)
        # Spark skips hidden files, so a running stream never sees this one half written.
        pq.write_table(make_arrow_table(SPECS[table], rows), files / ".arriving")
        if day:
            landed = datetime.fromisoformat(f"{day}T23:00Z").timestamp()
            os.utime(files / ".arriving", (landed, landed))
        (files / ".arriving").rename(files / f"{len(list(files.iterdir()))}.parquet")


@pytest.fixture
def landing(tmp_path):
    return LandingZone(tmp_path)


def run_with_failure_after_each_write(job, monkeypatch):
    """Restart ``job`` until it ends. It is stopped once just after each table that it writes."""
    save, written = Table._save, set()

    def save_and_stop(table, *arguments):
        save(table, *arguments)
        if table.path not in written:
            written.add(table.path)
            raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(Table, "_save", save_and_stop)
        while True:
            try:
                job()
                break
            except StreamingQueryException as error:
                assert "stopped for the test" in str(error)
    assert written


@pytest.mark.parametrize(
    ("job", "streams", "spec"), JOBS, ids=[job.__name__ for job, *_ in JOBS]
)
def test_batches_and_restarts_do_not_change_the_result(
    spark, odd_dir, landing, monkeypatch, job, streams, spec
):
    tables = make_edge_case_tables(seed=1)
    for name, rows in tables.items():
        random.Random(2).shuffle(rows)
        if name not in streams:
            landing.deliver(name, rows)

    def deliver(part):
        for name in streams:
            landing.deliver(name, tables[name][part::3])

    deliver(0)
    first = job(spark, *landing.paths)
    deliver(1)
    run_with_failure_after_each_write(lambda: job(spark, *landing.paths), monkeypatch)
    deliver(2)
    result = job(spark, *landing.paths)

    assert_matches_sql(
        result, odd_dir, load_statement(job.__name__), [spec.id] if spec else []
    )
    if spec:
        key = list(spec.business_key)
        still_there = first.join(result, key, "left_semi")
        assert set(values(still_there, spec.id, *key)) <= set(
            values(result, spec.id, *key)
        )


def test_rows_with_unknown_members_are_parked_as_they_came(spark, odd_dir, tmp_path):
    queries.stream_fact_upsert(spark, odd_dir, str(tmp_path))
    parked = read_table(spark, str(tmp_path), DEFERRED_ORDERS).drop("unresolved")
    unresolved = """
        SELECT s.* FROM s1_orders s
        NATURAL LEFT JOIN $craftsman_ids
        NATURAL LEFT JOIN $product_ids
        NATURAL LEFT JOIN $customer_ids
        WHERE craftsman + product + customer IS NULL OR order_created_date IS NULL
    """
    assert_matches_sql(parked, odd_dir, expand_references(unresolved))


def test_a_retry_releases_what_it_can_and_changes_no_stored_member(spark, tmp_path):
    outdated = feed_row(1, customer_address="an earlier address")
    orders = [outdated, feed_row(2, None), feed_row(3, product_name=None)]
    data = write_tables(tmp_path / "data", s1_orders=orders, d_customer=[customer()])
    output = str(tmp_path / "output")
    assert queries.stream_parked_order_retry(spark, data, output).count() == 1
    parked = values(
        read_table(spark, output, DEFERRED_ORDERS), "order_id", "unresolved"
    )
    assert parked == [(2, "order_created_date"), (3, "product_id")]
    assert values(read_table(spark, output, CUSTOMER)) == values(
        read_table(spark, data, CUSTOMER)
    )


def test_a_running_stream_lets_a_late_fact_join_two_bursts(spark, landing):
    source, output = landing.paths
    runner = StreamRunner(spark, output, interval="0 seconds")
    landing.deliver(FACT.name, [fact(day, f"2024-01-{day:02}") for day in (1, 15, 23)])
    stream = tallies.sessionize_orders(runner, read_stream(spark, source, FACT))
    try:
        stream.processAllAvailable()
        assert runner.table(tallies.ORDER_BURSTS).read().count() == 3
        landing.deliver(FACT.name, [fact(4, "2024-01-08")])
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert values(runner.table(tallies.ORDER_BURSTS).read()) == [
        (1, date(2024, 1, 1), date(2024, 1, 15), 3),
        (1, date(2024, 1, 23), date(2024, 1, 23), 1),
    ]


def test_a_missing_source_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_stream(spark, str(tmp_path), FACT)


def test_actions_outlast_housekeeping(spark, landing):
    landing.deliver(CUSTOMER.name, [customer(1), customer(2)])
    landing.deliver(S1_ORDERS.name, [feed_row(1), feed_row(2, **customer(7))])
    queries.stream_customer_upsert(spark, *landing.paths)
    compact_and_vacuum(Table(spark, landing.paths[1], CUSTOMER))
    rows = queries.stream_customer_upsert(spark, *landing.paths)
    assert values(rows, "stored_id", "action") == [
        (None, "inserted"),
        (1, "updated"),
        (2, "kept"),
    ]


def test_the_mart_stream_keeps_counts_and_no_facts(spark, landing):
    for name, row in dict(
        d_craftsman=craftsman, d_product=product, d_customer=customer
    ).items():
        landing.deliver(name, [row()])
    for _ in range(2):
        landing.deliver(FACT.name, [fact(number) for number in range(500)])
        mart = queries.stream_mart_refresh(spark, *landing.paths)
    assert values(mart, "count_order") == [(1000,)]
    files = (landing.folder.parent / "output").rglob("*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in files) < 20


def test_deduplication_keeps_narrow_keys_in_rocksdb(spark, landing):
    source, output = landing.paths
    landing.deliver(
        S1_ORDERS.name, [feed_row(1, product_description="long " * 1600)] * 3
    )
    feed = read_stream(spark, source, S1_ORDERS)
    stream = ingest.ingest_orders(StreamRunner(spark, output), feed)
    stream.awaitTermination()
    for number, operator in enumerate(stream.lastProgress.stateOperators):
        assert any(name.startswith("rocksdb") for name in operator.customMetrics)
        reader = spark.read.format("statestore").option("operatorId", number)
        (entry,) = reader.load(f"{output}/_checkpoints/ingest").collect()
        assert (
            set(entry.key.asDict()) <= {"_digest", "_lane"} and len(entry.key[0]) == 16
        )


DELIVERIES = {
    "2024-01-02": [
        feed_row(1, "2024-01-01"),
        feed_row(2, "2024-01-01"),
        feed_row(3, "2024-01-01", status="cancelled"),
        feed_row(4, "2024-01-01", status="on hold"),
        feed_row(None, "2020-01-01"),
    ],
    # The repeat of order 1 is no news, and the mistyped years concern only their own orders.
    "2024-01-16": [
        feed_row(1, "2024-01-01"),
        feed_row(2, "2024-01-01", "2024-01-15", "Done "),
        feed_row(5, "9999-01-01"),
        feed_row(6, "2024-01-16", "2026-01-15", "done"),
    ],
    "2024-01-20": [feed_row(1, "2024-01-01", status="delivery")],
    # Outdated states are no news either.
    "2024-02-10": [
        feed_row(order, "2024-01-01", status="in progress") for order in (1, 2)
    ],
}
EXPECTED_ALERTS = [
    (1, "cleared", "2024-01-20", "delivery", "2024-01-01", 19),
    (1, "raised", "2024-01-16", "created", "2024-01-01", 15),
    (1, "raised", "2024-02-04", "delivery", "2024-01-20", 15),
    (4, "raised", "2024-01-17", "on hold", "2024-01-02", 15),
    (6, "raised", "2024-01-31", "created", "2024-01-16", 15),
]


def test_alerts_appear_on_their_day_in_a_live_run_with_restarts(
    spark, landing, monkeypatch
):
    def run():
        as_of = date.fromisoformat(day)
        return queries.stream_stalled_order_alerts(spark, *landing.paths, as_of=as_of)

    for day in sorted([*DELIVERIES, "2024-01-17"]):
        if day in DELIVERIES:
            landing.deliver(S1_ORDERS.name, DELIVERIES[day], day)
        if day == "2024-01-16":
            run_with_failure_after_each_write(run, monkeypatch)
        assert normalized_values(run()) == [
            alert for alert in EXPECTED_ALERTS if alert[2] <= day
        ]


@pytest.mark.parametrize(("batch_bytes", "batches"), [(2**30, 1), (1, 4)])
def test_a_backlog_gives_the_alerts_of_the_live_run(
    spark, landing, batch_bytes, batches
):
    source, output = landing.paths
    for day, rows in DELIVERIES.items():
        landing.deliver(S1_ORDERS.name, rows, day)
    watch = StalledOrderWatch(StreamRunner(spark, output), lambda: date(2024, 2, 10))
    stream = watch.start(read_stream(spark, source, S1_ORDERS, batch_bytes))
    stream.awaitTermination()
    assert stream.lastProgress.batchId + 1 == batches
    assert normalized_values(watch.runner.table(ORDER_ALERTS).read()) == EXPECTED_ALERTS


def test_the_status_log_shows_holds_reopenings_and_late_reports(spark, landing):
    def alerts_after(*reports):
        rows = [
            dict(order_id=order, order_status=status, status_dttm=datetime(2024, *time))
            for order, status, *time in reports
        ]
        landing.deliver(STATUS_LOG.name, rows)
        as_of = date(2024, 2, 10)
        return normalized_values(
            queries.stream_status_log_alerts(spark, *landing.paths, as_of=as_of)
        )

    resumed = [
        (1, "in progress", 1, 1),
        (1, "on hold", 1, 10, 8),
        (1, "in progress", 1, 10, 9),
    ]
    reopened = [(2, "Done ", 1, 1), (2, "in progress", 1, 20), (2, "done", 2, 8)]
    repeated = [
        (3, "created", 1, 1),
        (3, "created", 1, 14),
        (3, "done", 12, 1),
        (3, None, 1, 9),
    ]
    lasting = [
        (1, "raised", "2024-01-25", "in progress", "2024-01-10", 15),
        (2, "cleared", "2024-02-08", "done", "2024-01-20", 19),
        (2, "raised", "2024-02-04", "in progress", "2024-01-20", 15),
    ]
    withdrawn = (3, "raised", "2024-01-16", "created", "2024-01-01", 15)
    assert alerts_after(*resumed, *reopened, *repeated) == [*lasting, withdrawn]
    assert alerts_after((3, "cancelled", 1, 15)) == lasting
