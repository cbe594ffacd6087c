"""Tests that compare each operator with a pure Python reference implementation."""

import itertools
import random
import statistics
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from stallbook.operators import graphs, ordered
from stallbook.operators.ids import staged_with_ids
from stallbook.operators.intervals import merge_close_ranges
from stallbook.operators.joins import lookup_join, match_stored
from stallbook.operators.ranking import max_row_per_key, most_frequent
from stallbook.scratch import staged
from tests.samples import values


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture
def many_slices(settings):
    """Disable AQE partition coalescing so small test inputs span multiple partitions."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("kind", ["long", "string"])
def test_lookup_join_matches_builtin_join(spark, kind, how):
    keys = [(key,) for key in (None, -(2**63), -1, 0, 0, 5, 2**63 - 1)]
    df = spark.createDataFrame(keys, "key long").selectExpr(f"CAST(key AS {kind})")
    lookup_df = (
        df.distinct().where("key IS DISTINCT FROM '5'").withColumn("found", F.lit(True))
    )
    assert values(lookup_join(df, lookup_df, ["key"], how)) == values(
        df.join(lookup_df, "key", how)
    )
    assert lookup_join(df, lookup_df, ["key"], nulls_match=True).count() == 6


def test_lookup_join_rejects_key_types_that_hash_differently(spark):
    ids_df = spark.range(3)
    with pytest.raises(TypeError):
        lookup_join(ids_df, ids_df.selectExpr("CAST(id AS decimal(20, 0))"), ["id"])


def test_match_stored_splits_left_join_into_matched_and_unmatched(spark):
    incoming_df = spark.createDataFrame(
        [("a", 1), ("b", None), ("c", None)], "key string, new int"
    )
    stored_df = spark.createDataFrame(
        [("a", 7), ("a", 8), ("b", None), ("z", 9)], "key string, old int"
    )
    matched_df, unmatched_df = match_stored(incoming_df, stored_df, ["key"])
    pairs = values(matched_df, "key", "new", "stored.old")
    assert pairs == [("a", 1, 7), ("a", 1, 8), ("b", None, None)]
    assert values(unmatched_df) == [("c", None)]


def collect_with_ids(df, last_id=0):
    with staged_with_ids(df, "id", ["key"], last_id) as staged_df:
        return values(staged_df)


def test_new_ids_continue_from_last_id_and_existing_ids_are_preserved(spark):
    df = spark.range(1000, numPartitions=7).selectExpr(
        "id AS key", "if(id < 10, id, NULL) AS id"
    )
    ids = dict(collect_with_ids(df, last_id=50))
    assert [ids[key] for key in range(10)] == list(range(10))
    assert sorted(ids[key] for key in range(10, 1000)) == list(range(51, 51 + 990))


def test_new_ids_are_independent_of_row_order_within_partitions(spark):
    keys_df = spark.range(500).toDF("key")
    from_ascending, from_descending = (
        collect_with_ids(df.repartition(5, "key"))
        for df in (keys_df, keys_df.selectExpr("499 - key AS key"))
    )
    assert from_ascending == from_descending


def test_new_ids_are_deterministic_across_task_retries(spark, monkeypatch):
    @F.udf("long")
    def fail_on_first_attempt(row_id):
        if row_id % 2**33 == 20 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")
        return row_id

    def stage_with_failures(numbered_df):
        return staged(
            numbered_df.withColumn("_serial", fail_on_first_attempt("_serial"))
        )

    df = spark.range(500).toDF("key").repartition(4, "key")
    expected = collect_with_ids(df)
    monkeypatch.setattr("stallbook.operators.ids.staged", stage_with_failures)
    assert collect_with_ids(df) == expected


def test_max_row_per_key_ranks_nulls_lowest_and_strings_by_code_point(spark):
    df = spark.createDataFrame(
        [
            (1, None, "z"),
            (1, 0, None),
            (2, 1, "\uff5e"),
            (2, 1, "\U0001f381"),
            (3, None, None),
        ],
        "key int, day int, text string",
    )
    assert values(max_row_per_key(df, ["key"], ["day", "text"])) == [
        (1, 0, None),
        (2, 1, "\U0001f381"),
        (3, None, None),
    ]


def test_most_frequent_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    counts_df = spark.createDataFrame(
        [(1, None, 9), (1, "b", 2), (1, "a", 2), (1, "A", 1), (2, None, 1)],
        "key int, value string, times long",
    )
    modes_df = counts_df.groupBy("key").agg(most_frequent("value", "times"))
    assert values(modes_df) == [(1, "a"), (2, None)]


def test_running_totals_continue_across_partitions(spark, chance, many_slices):
    groups = ["hot", "hot", "cold", None]
    rows = [(chance.choice(groups), n, chance.randint(-5, 9)) for n in range(600)]
    running_sums = Counter()
    totals = Counter()
    expected = {}
    for group, _, amount in rows:
        totals[group] += amount
    for group, position, amount in reversed(rows):
        running_sums[group] += amount
        expected[position] = (running_sums[group], totals[group])

    df = spark.createDataFrame(rows, "kind string, place int, amount int")
    result_df = ordered.running_totals(
        df, [F.desc("place")], {"sum": F.col("amount")}, ["kind"]
    )
    assert {
        row.place: (row.sum, row.sum_total) for row in result_df.collect()
    } == expected


def test_exact_and_histogram_medians_match_reference(spark, chance, many_slices):
    rows = [
        (chance.choice([0, n % 40]), chance.choice([None, *range(-4, 9)]))
        for n in range(300)
    ]
    non_null_by_key = {
        key: [v for k, v in rows if k == key and v is not None] for key, _ in rows
    }
    expected = {
        key: statistics.median(group) for key, group in non_null_by_key.items() if group
    }

    df = spark.createDataFrame([*rows, (99, None)], "key int, value int")
    exact_df = ordered.exact_median(df, ["key"], F.col("value"), "median")
    assert dict(exact_df.collect()) == expected
    histogram_df = df.groupBy("key", "value").count()
    medians = dict(
        ordered.histogram_median(histogram_df, ["key"], "value", "count").collect()
    )
    assert medians == {**dict.fromkeys([*non_null_by_key, 99]), **expected}


def test_explode_sequence_crosses_block_boundaries(spark):
    df = spark.createDataFrame([(1,), (10_000,), (20_001,)], "up_to long")
    grouped = ordered.explode_sequence(df, "up_to", "n").groupBy("up_to")
    stats_df = grouped.agg(F.count("*"), F.count_distinct("n"), F.max("n"), F.min("n"))
    assert values(stats_df) == [(n, n, n, n, 1) for n in (1, 10_000, 20_001)]


def test_ranges_within_max_gap_merge_across_nested_range(spark):
    def to_dates(*offsets):
        return [date(2024, 1, 1) + timedelta(offset) for offset in offsets]

    ranges_df = spark.createDataFrame(
        [(1, *to_dates(*span)) for span in ((0, 30), (2, 3), (37, 37), (45, 46))],
        "key int, first_date date, last_date date",
    )
    merged_df = merge_close_ranges(ranges_df, "key", 7, F.count("*"))
    assert values(merged_df) == [(1, *to_dates(0, 37), 3), (1, *to_dates(45, 46), 1)]


def test_connected_components_handles_long_chains_stars_and_cycles(spark, chance):
    nodes = chance.sample(range(-500, 500), 400)
    chain = nodes[:150]
    star = nodes[150:250]
    rest = nodes[250:]
    edges = [*itertools.pairwise(chain), *((max(star), node) for node in star)]
    edges += [tuple(chance.choices(rest, k=2)) for _ in range(110)]
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))

    roots_df = graphs.connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    expected = [
        (node, min(group)) for node, group in components.items() if node != min(group)
    ]
    assert values(roots_df) == sorted(expected)


@pytest.mark.parametrize("iterations", [0, 3, 4])
def test_bipartite_page_rank_matches_full_graph_page_rank(
    spark, chance, monkeypatch, iterations
):
    monkeypatch.setattr(graphs, "_STEPS_PER_PLAN", 2)
    weights = Counter((chance.randrange(5), chance.randrange(9)) for _ in range(40))
    edges = {
        (("seller", a), ("buyer", b)): weight for (a, b), weight in weights.items()
    }
    edges |= {(dst, src): weight for (src, dst), weight in edges.items()}
    out_weights = Counter()
    for (src, _), weight in edges.items():
        out_weights[src] += weight
    scores = dict.fromkeys(out_weights, 1.0)
    for _ in range(iterations):
        previous, scores = scores, dict.fromkeys(out_weights, 0.15)
        for (src, dst), weight in edges.items():
            scores[dst] += 0.85 * previous[src] * weight / out_weights[src]

    edges_df = spark.createDataFrame(
        [(*pair, weight) for pair, weight in weights.items()],
        "seller long, buyer long, weight long",
    )
    ranks_df = graphs.bipartite_page_rank(edges_df, "seller", "buyer", iterations)
    expected = {
        node: score for (side, node), score in scores.items() if side == "seller"
    }
    assert dict(values(ranks_df, "seller", "score")) == pytest.approx(expected)


def edit_distance(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    if one[0] == other[0]:
        return edit_distance(one[1:], other[1:])
    suffix_pairs = ((one[1:], other), (one, other[1:]), (one[1:], other[1:]))
    return 1 + min(itertools.starmap(edit_distance, suffix_pairs))
