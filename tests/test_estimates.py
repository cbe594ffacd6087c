"""Tests that sketch and sample estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from stallbook.reports import estimates
from stallbook.schemas import DIMENSIONS
from stallbook.sources.warehouse import Warehouse
from tests.samples import customer, product, values, make_warehouse


@pytest.fixture(scope="module", params=["odd", "crowded"])
def warehouse(request, spark, odd_dir):
    """Return the edge-case warehouse, or a skewed one whose cardinality exceeds sketch capacity."""
    if request.param == "odd":
        return Warehouse.read(spark, odd_dir)
    facts = spark.range(90_000, numPartitions=6).selectExpr(
        "id AS order_id",
        "if(id % 100 = 0, 0, if(id % 250 = 1, 1, pmod(hash(id), 9000))) AS product_id",
        "1L AS craftsman_id",
        "if(id % 3 = 0, 7L, pmod(xxhash64(id), 30000)) AS customer_id",
        "DATE '2023-12-01' + int(id % 89) AS order_created_date",
        "order_created_date + nullif(pmod(hash(id, 1), 400) - 5, 9) AS order_completion_date",
        "nullif(string(id % 31), '0') AS order_status",
    )
    base_warehouse = make_warehouse(
        spark,
        [],
        products=[product(n, f"{n - 20}.25") for n in range(9000)],
        customers=[customer(n) for n in range(30_000)],
    )
    return replace(
        base_warehouse,
        facts=facts.withColumn("product_id", F.col("product_id").cast("long")),
    )


@pytest.fixture(scope="module")
def orders(warehouse):
    date_columns = ("order_created_date", "order_completion_date")
    dated_orders = warehouse.dated().orders()
    return values(
        dated_orders, *date_columns, "product_type", "product_price", "customer_id"
    )


def test_distinct_customer_estimates_are_within_five_percent(warehouse, orders):
    customer_ids = defaultdict(list)
    for created, _, category, _, customer_id in orders:
        for period in (f"{created:%Y-%m}", f"{created:%Y}", "all"):
            customer_ids[category, period].append(customer_id)

    rows = estimates.active_customers(estimates.customer_sketches(warehouse)).collect()
    assert Counter((row.product_type, row.period) for row in rows) == Counter(
        customer_ids.keys()
    )
    for category, period, count, estimate in rows:
        assert count == len(customer_ids[category, period])
        assert estimate == pytest.approx(
            len(set(customer_ids[category, period])), rel=0.05, abs=2
        )


def test_quantile_rank_error_is_within_half_a_percent(warehouse, orders):
    observations = defaultdict(list)
    for created, completed, _, price, _ in orders:
        lead_days = completed and (completed - created).days
        for measure, value in (("price", price), ("lead_days", lead_days)):
            for period in (f"{created:%Y-%m}", "all") if value is not None else ():
                observations[measure, period].append(value)

    rows = estimates.estimate_order_quantiles(warehouse).collect()
    assert Counter((row.measure, row.period) for row in rows) == Counter(
        observations.keys()
    )
    for row in rows:
        sorted_values = sorted(observations[row.measure, row.period])
        count = row.value_count
        assert count == len(sorted_values)
        assert sorted_values[0] <= row.p50 <= row.p90 <= row.p99 <= sorted_values[-1]
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (
                bisect_left(sorted_values, estimate) <= (quantile + 0.005) * count + 1
            )
            assert (
                bisect_right(sorted_values, estimate) >= (quantile - 0.005) * count - 1
            )


def test_heavy_hitters_include_all_frequent_members_and_exclude_rare_ones(warehouse):
    facts = warehouse.facts.collect()
    exact_counts = Counter(
        (spec.member, fact[spec.id]) for fact in facts for spec in DIMENSIONS
    )
    rows = estimates.find_heavy_hitters(warehouse.facts).collect()
    estimated_counts = {(row.dimension, row.member_id): row.est_orders for row in rows}

    assert {row.total_orders for row in rows} == {len(facts)}
    assert estimated_counts.keys() >= {
        member for member, count in exact_counts.items() if 100 * count >= len(facts)
    }
    for member, estimate in estimated_counts.items():
        assert 200 * exact_counts[member] >= len(facts)
        assert abs(estimate - exact_counts[member]) <= 0.001 * len(facts)


def test_stratified_sample_is_deterministic_and_uniform_in_every_stratum(warehouse):
    strata = defaultdict(list)
    columns = ("order_id", "order_created_date", "order_status")
    for order_id, created, status in values(warehouse.facts, *columns):
        strata[created and f"{created:%Y-%m}", status].append(order_id)

    sample = values(estimates.draw_stratified_sample(warehouse.facts))
    assert sample == values(
        estimates.draw_stratified_sample(warehouse.facts.repartition(5, "customer_id"))
    )
    assert sample != values(estimates.draw_stratified_sample(warehouse.facts, seed=1))

    in_lower_half = []
    for stratum, ids in strata.items():
        ranks, sampled_ids, sizes, weights = zip(
            *(row[2:] for row in sample if row[:2] == stratum)
        )
        assert list(ranks) == list(range(1, min(20, len(ids)) + 1))
        assert len(set(sampled_ids) & set(ids)) == len(sampled_ids) and set(sizes) == {
            len(ids)
        }
        assert sum(weights) == pytest.approx(len(ids))
        in_lower_half += [
            sampled_id < ids[len(ids) // 2]
            for sampled_id in sampled_ids
            if len(ids) > 20
        ]
    assert sum(in_lower_half) == pytest.approx(len(in_lower_half) / 2, rel=0.12)
