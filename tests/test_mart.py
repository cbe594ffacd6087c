"""Tests for the customer mart's metrics, constraints and incremental refresh."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stallbook.defaults import LAST_WATERMARK
from stallbook.mart import delta, reconcile, store
from stallbook.mart.refresh import (
    apply_delta,
    rebuild_mart,
    rebuild_mart_if_valid,
    refresh_mart,
)
from stallbook.mart.replay import simulate_refresh_restart
from stallbook.mart.rows import candidate_rows
from stallbook.mart.store import INITIAL_WATERMARK, MartStore
from stallbook.operators.ids import require_unique_ids
from stallbook.schemas import MART, STATUS_COUNTS
from stallbook.scratch import staged
from stallbook.sources.warehouse import Warehouse
from stallbook.statements import load_statement
from tests.comparison import assert_equals_rebuild, assert_matches_sql
from tests.samples import (
    DEFAULT_LOAD_TIME,
    craftsman,
    customer,
    fact,
    product,
    values,
    make_warehouse,
)

WATERMARK = date(2024, 6, 1)
AFTER_WATERMARK = datetime(2024, 6, 5, 2)
RUN_DATE = date(2024, 6, 9)


@pytest.fixture
def mart(spark, tmp_path):
    return MartStore(spark, str(tmp_path))


def build_until_watermark(warehouse, mart):
    with mart.stage(candidate_rows(warehouse)) as staged_rows:
        mart.replace_all(staged_rows)
    mart.log_load(WATERMARK)


def test_median_interpolates_keeps_negatives_and_skips_open_orders(spark):
    completion_days = {
        1: (11, 12, 17, 18),
        2: (11, 12, 17, None),
        3: (7, 9),
        4: (None,),
    }
    facts = [
        fact(month * 10 + n, f"2024-0{month}-10", day and f"2024-0{month}-{day:02}")
        for month, days in completion_days.items()
        for n, day in enumerate(days)
    ]
    result_df = candidate_rows(make_warehouse(spark, facts))
    assert values(result_df, "report_period", "median_time_order_completed") == [
        ("2024-01", Decimal("4.5")),
        ("2024-02", Decimal("2.0")),
        ("2024-03", Decimal("-2.0")),
        ("2024-04", None),
    ]


@pytest.mark.parametrize("sign", ["", "-"])
def test_money_metrics_skip_null_prices_and_round_half_away_from_zero(spark, sign):
    products = [product(1, f"{sign}0.02"), product(2, f"{sign}0.03"), product(3, None)]
    warehouse = make_warehouse(
        spark, [fact(n, product_id=n) for n in (1, 2, 3)], products=products
    )
    money_cols = ("customer_money_spend", "platform_money", "avg_price_order")
    expected = [Decimal(sign + amount) for amount in ("0.05", "0.01", "0.03")]
    assert values(candidate_rows(warehouse), *money_cols, "count_order") == [
        (*expected, 3)
    ]


def test_status_counts_use_exact_match_and_exclude_nulls(spark):
    statuses = ("created", "in progress", "delivery", "done", "Done", None)
    warehouse = make_warehouse(
        spark, [fact(n, status=status) for n, status in enumerate(statuses)]
    )
    assert values(candidate_rows(warehouse), "count_order", *STATUS_COUNTS) == [
        (6, 1, 1, 1, 1, 4)
    ]


def test_top_category_and_craftsman_span_all_months_and_break_ties_by_smallest_value(
    spark,
):
    facts = [
        fact(1, "2024-01-01"),
        fact(2, "2024-02-01", product_id=2, craftsman_id=2),
        fact(3, None, product_id=3, craftsman_id=2),
    ]
    products = [product(1, type="toys"), product(2, type="soap"), product(3, type=None)]
    result_df = candidate_rows(
        make_warehouse(spark, facts, [craftsman(1), craftsman(2)], products)
    )
    assert (
        values(result_df, "top_product_category", "top_craftsman") == [("soap", 2)] * 3
    )


def test_rows_violating_constraints_are_quarantined(spark, mart):
    facts = [fact(1), fact(2, None), fact(3, customer_id=2), fact(4)]
    facts += [fact(n, "2024-02-01", product_id=2) for n in (5, 6)]
    warehouse = make_warehouse(
        spark,
        facts,
        products=[product(1), product(2, "9999999999999.99")],
        customers=[customer(1, address=""), customer(2, name=None, birthday=None)],
    )
    bad_date = F.expr("if(order_id = 4, DATE '20240-01-01', order_created_date)")
    warehouse = replace(
        warehouse, facts=warehouse.facts.withColumn("order_created_date", bad_date)
    )
    rebuild_mart(warehouse, mart, RUN_DATE)
    assert values(mart.rows.read(), "customer_id", "report_period") == [(1, "2024-01")]
    assert values(mart.quarantine.read(), "broken_rules") == [
        ("customer_name,customer_birthday",),
        ("money_range",),
        ("period_length",),
        ("report_period",),
    ]


@pytest.mark.parametrize("ids", [(1, 1), (1, None)])
def test_ids_must_be_non_null_and_unique(spark, ids):
    with pytest.raises(ValueError, match="mart rows have the id"):
        require_unique_ids(
            spark.createDataFrame([(row_id,) for row_id in ids], "id long"), MART
        )


@pytest.mark.parametrize("job", [rebuild_mart, refresh_mart])
def test_id_collision_leaves_existing_mart_unchanged(spark, mart, monkeypatch, job):
    def collect_mart_tables():
        return [
            values(table.read()) for table in (mart.rows, mart.quarantine, mart.log)
        ]

    def stage_with_duplicate_ids(df, *_):
        return staged(df.withColumn("id", F.lit(1)))

    build_until_watermark(make_warehouse(spark, [fact(1)]), mart)
    before = collect_mart_tables()
    facts = [
        fact(1),
        *(fact(n, day, customer_id=2) for n, day in ((2, "2024-01-01"), (3, None))),
    ]
    warehouse = make_warehouse(
        spark, facts, customers=[customer(1), customer(2, load_dttm=AFTER_WATERMARK)]
    )
    monkeypatch.setattr(store, "staged_with_ids", stage_with_duplicate_ids)
    with pytest.raises(ValueError, match="mart rows have the id 1"):
        job(warehouse, mart, RUN_DATE)
    assert collect_mart_tables() == before


def test_strict_publishing_is_all_or_nothing(spark, mart):
    assert (
        rebuild_mart_if_valid(make_warehouse(spark, [fact(1)]), mart, RUN_DATE)
        .first()
        .published
    )
    rows = values(mart.rows.read())
    log = values(mart.log.read())
    assert len(rows) == 1 and log == [(1, DEFAULT_LOAD_TIME.date())]

    invalid_warehouse = make_warehouse(spark, [fact(1), fact(2), fact(3, None)])
    assert (
        not rebuild_mart_if_valid(invalid_warehouse, mart, RUN_DATE).first().published
    )
    assert (values(mart.rows.read()), values(mart.log.read())) == (rows, log)


def test_first_refresh_after_setup_is_a_full_load(spark, mart):
    warehouse = make_warehouse(spark, [fact(1), fact(2, None)])
    build_until_watermark(warehouse, mart)
    mart.set_up()
    assert mart.mark() == INITIAL_WATERMARK
    assert mart.rows.read().isEmpty() and mart.quarantine.read().isEmpty()
    assert refresh_mart(warehouse, mart, RUN_DATE).delta_orders == 2
    assert_equals_rebuild(mart, warehouse)


def test_refresh_inserts_new_months_and_preserves_ids_without_double_counting(
    spark, mart
):
    customers = [
        customer(1),
        customer(2),
        customer(3, load_dttm=datetime(2024, 6, 3, 2)),
    ]
    old_facts = [fact(1, "2024-01-01"), fact(2, "2024-02-01"), fact(3, customer_id=2)]
    new_facts = [fact(4, "2024-02-02"), fact(5, "2024-06-04"), fact(6, customer_id=3)]
    build_until_watermark(make_warehouse(spark, old_facts, customers=customers), mart)
    original_ids = values(mart.rows.read(), "id", "customer_id", "report_period")

    facts = old_facts + [{**row, "load_dttm": AFTER_WATERMARK} for row in new_facts]
    report = refresh_mart(
        make_warehouse(spark, facts, customers=customers), mart, RUN_DATE
    )
    assert values(
        report.rows(), "customer_id", "report_period", "count_order", "action"
    ) == [
        (1, "2024-01", 1, "updated"),
        (1, "2024-02", 2, "updated"),
        (1, "2024-06", 1, "inserted"),
        (2, "2024-01", 1, "kept"),
        (3, "2024-01", 1, "inserted"),
    ]
    assert set(original_ids) < set(
        values(mart.rows.read(), "id", "customer_id", "report_period")
    )
    assert values(report.summary()) == [
        ("increment datamart", WATERMARK, date(2024, 6, 3), 3, 2, 2, 2, 1)
    ]
    assert values(mart.log.read()) == [(1, WATERMARK), (2, date(2024, 6, 3))]


def test_rows_loaded_at_watermark_are_skipped_and_empty_delta_logs_run_date(
    spark, mart
):
    warehouse = make_warehouse(spark, [fact(1, load_dttm=datetime(2024, 6, 1))])
    build_until_watermark(warehouse, mart)
    version = mart.rows.version()
    assert refresh_mart(warehouse, mart, RUN_DATE).delta_orders == 0
    assert (mart.rows.version(), mart.mark()) == (version, RUN_DATE)


def test_rows_move_between_mart_and_quarantine_when_their_customer_changes(spark, mart):
    facts = [fact(1), fact(2, customer_id=2)]
    before = [customer(1), customer(2, address=None)]
    build_until_watermark(make_warehouse(spark, facts, customers=before), mart)
    after = [
        customer(1, address=None, load_dttm=AFTER_WATERMARK),
        customer(2, load_dttm=AFTER_WATERMARK),
    ]
    refresh_mart(make_warehouse(spark, facts, customers=after), mart, RUN_DATE)
    assert values(mart.rows.read(), "customer_id") == [(2,)]
    assert values(mart.quarantine.read(), "customer_id") == [(1,)]


def test_refresh_interrupted_before_watermark_update_reruns_idempotently(
    spark, odd_dir, mart
):
    warehouse = Warehouse.read(spark, odd_dir)
    build_until_watermark(warehouse.as_of(WATERMARK), mart)
    apply_delta(warehouse, mart, RUN_DATE)
    assert mart.mark() == WATERMARK
    written = values(mart.rows.read())

    runs = simulate_refresh_restart(warehouse, mart, RUN_DATE)
    assert values(runs, "run", "log_rows", "mart_rows") == [
        (n, n, len(written)) for n in (1, 2, 3)
    ]
    assert values(mart.rows.read()) == written
    assert_equals_rebuild(mart, warehouse)


def test_delta_is_correct_when_changed_ids_exceed_broadcast_limit(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(delta, "MAX_BROADCAST_IDS", 0)
    orders_df = delta.get_changed_orders(Warehouse.read(spark, odd_dir), LAST_WATERMARK)
    assert_matches_sql(orders_df, odd_dir, load_statement("delta_orders"))


@pytest.fixture
def stale(spark):
    """Return a warehouse and its monthly mart totals as of the watermark.

    One existing and one new customer have orders loaded after the watermark.
    """
    facts = [fact(1, "2024-01-01"), fact(2, "2024-02-01")]
    for customer_id in (1, 2):
        fields = {"customer_id": customer_id, "load_dttm": AFTER_WATERMARK}
        facts.append(fact(10 + customer_id, "2024-02-02", **fields))
        facts.append(
            fact(20 + customer_id, "2024-03-01", product_id=2, craftsman_id=2, **fields)
        )
    warehouse = make_warehouse(
        spark,
        facts,
        [craftsman(1), craftsman(2)],
        [product(1), product(2, type=None)],
        [customer(1), customer(2)],
    )
    return warehouse, reconcile.month_totals(warehouse.as_of(WATERMARK))


def test_changed_customers_are_classified_as_existing_or_new(stale):
    plan_df = delta.plan_customer_refresh(*stale, WATERMARK)
    assert values(plan_df) == [(1, "existing", 2, 2, 4, 3), (2, "new", 0, 2, 2, 2)]


def test_drift_lists_missing_and_stale_months(stale):
    assert values(reconcile.drift(*stale), "customer_id", "report_period", "drift") == [
        (1, "2024-02", "stale"),
        (1, "2024-03", "missing"),
        (2, "2024-02", "missing"),
        (2, "2024-03", "missing"),
    ]


def test_legacy_refresh_fans_out_inserts_and_inflates_updates(stale):
    inserts_df = reconcile.legacy_inserts(*stale, WATERMARK)
    assert values(inserts_df) == [
        (2, period, category, craftsman_id, 1, Decimal("10.00"))
        for period in ("2024-02", "2024-03")
        for category in (None, "toys")
        for craftsman_id in (1, 2)
    ]
    updates_df = reconcile.legacy_updates(*stale, WATERMARK)
    assert values(
        updates_df, "report_period", "true_orders", "count_order", "candidate_rows"
    ) == [
        ("2024-01", 1, 4, 4),
        ("2024-02", 2, 8, 4),
        ("2024-03", 1, 4, 4),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_inflated_count_stays_exact_and_raises_on_bigint_overflow(
    spark, settings, ansi
):
    settings({"spark.sql.ansi.enabled": ansi})
    months_df = spark.createDataFrame(
        [(1, WATERMARK, 10**10, Decimal(1), 10**9, 36, 1)],
        "customer_id long, month date, true_orders long, true_spend decimal(25,2),"
        " delta_orders long, mart_rows long, candidate_rows long",
    )
    updates_df = reconcile.inflate_legacy_metrics(months_df)
    assert updates_df.first().count_order == 36 * 10**19
    with pytest.raises(PySparkException, match="outgrows a bigint"):
        reconcile.with_bigint_counts(updates_df).collect()
