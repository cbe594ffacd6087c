"""Test the jobs' physical plans with automatic broadcast joins disabled."""

import re

import pytest
from pyspark.sql import functions as F

from stallbook.defaults import LAST_WATERMARK, NEXT_LOAD_TIME
from stallbook.mart import delta
from stallbook.mart.rows import candidate_rows, changed_candidate_rows
from stallbook.operators.joins import lookup_join
from stallbook.operators.merge import upsert_outcomes
from stallbook.operators.ranking import top_per_group
from stallbook.plans.load import load_warehouse
from stallbook.plans.members import deduplicate_members
from stallbook.reports.craftsmen import month_report
from stallbook.schemas import CUSTOMER, FACT, S1_ORDERS, WAREHOUSE_TABLES
from stallbook.scratch import materialize
from stallbook.sources import tables
from stallbook.sources.feeds import read_extracts
from stallbook.sources.tables import read_table
from stallbook.sources.warehouse import Warehouse, WarehouseStore


@pytest.fixture
def plan_of(settings, capsys):
    """Return a function that executes a DataFrame and returns its final physical plan."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def warehouse(spark, small_dir):
    return Warehouse.read(spark, small_dir)


@pytest.mark.parametrize("kind", ["long", "string"])
def test_lookup_join_splits_skewed_partition_between_aggregations(spark, plan_of, kind):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        f"CAST(if(id % 3 = 0, 0, id) AS {kind}) AS key", "xxhash64(id) AS value"
    )
    counts_df = skewed_df.groupBy("key").count()

    def get_aggregation_plan(joined_df):
        return plan_of(joined_df.groupBy("key").agg(F.max("value"), F.max("count")))

    assert "skew=true" in get_aggregation_plan(
        lookup_join(skewed_df, counts_df, ["key"])
    )
    assert "skew=true" not in get_aggregation_plan(skewed_df.join(counts_df, "key"))


def test_mart_prunes_unused_columns_and_avoids_single_partition_stages(
    warehouse, plan_of
):
    plan = plan_of(candidate_rows(warehouse))
    assert not re.search("product_description|craftsman_address", plan)
    assert not re.search(
        "SinglePartition|Broadcast|Cartesian|ObjectHashAggregate", plan
    )


@pytest.mark.parametrize("report", [candidate_rows, month_report])
def test_monthly_report_scans_and_shuffles_star_schema_once(warehouse, plan_of, report):
    plan = plan_of(report(warehouse))
    assert (plan.count("f_order.parquet"), plan.count("FileScan")) == (1, 4)
    assert plan.count("ReusedExchange") == 2


def test_mart_jobs_apply_pending_merges_once_per_table(
    spark, small_dir, tmp_path, plan_of
):
    def count_applied_merges(df):
        return len(re.findall(r"LeftAnti.*_version", plan_of(df)))

    store = WarehouseStore.open(spark, str(tmp_path), origin=small_dir)
    load_warehouse(read_extracts(spark, small_dir), store, NEXT_LOAD_TIME)
    loaded_warehouse = store.read()
    candidate_ids_df = delta.get_candidate_customer_ids(
        loaded_warehouse, LAST_WATERMARK
    )
    history = loaded_warehouse.of_customers(materialize(candidate_ids_df))

    assert count_applied_merges(candidate_rows(loaded_warehouse)) == len(
        WAREHOUSE_TABLES
    )
    assert count_applied_merges(candidate_ids_df) == 0
    assert count_applied_merges(changed_candidate_rows(history, LAST_WATERMARK)) == len(
        WAREHOUSE_TABLES
    )


def test_read_after_large_merge_shuffles_only_recent_facts(
    spark, small_dir, tmp_path, plan_of, monkeypatch
):
    monkeypatch.setattr(tables, "TINY_PENDING_BYTES", 0)
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", 3)
    fact_table = tables.open_table(spark, str(tmp_path), FACT, origin=small_dir)
    ids = sorted(row.order_id for row in fact_table.read().collect())
    is_changed = F.col("order_id").isin(ids[:3]) | (F.col("order_id") >= ids[-100])
    fact_table.merge(
        fact_table.read().where(is_changed).withColumn("action", F.lit("updated"))
    )

    old_facts_plan, recent_facts_plan = plan_of(fact_table.read()).split(
        "Exchange hashpartitioning", 1
    )

    assert (
        "BroadcastHashJoin" in old_facts_plan
        and f"LessThan(order_id,{ids[-100]})" in old_facts_plan
    )
    assert (
        f"GreaterThanOrEqual(order_id,{ids[-100]})" in recent_facts_plan
        and "LessThan" not in recent_facts_plan
    )
    assert sorted(row.order_id for row in fact_table.read().collect()) == ids


def test_delta_filters_facts_before_shuffle(warehouse, plan_of):
    plan = plan_of(delta.get_changed_customers(warehouse, LAST_WATERMARK))
    fact_scan_stage = plan.split("f_order.parquet")[0].rsplit(
        "Exchange hashpartitioning"
    )[-1]
    assert fact_scan_stage.count("BroadcastHashJoin") == 3
    assert plan.count("GreaterThan(load_dttm,") == 3


def test_watermark_is_pushed_down_to_fact_scan_when_dimensions_are_unchanged(
    warehouse, plan_of
):
    unchanged = Warehouse(warehouse.facts, warehouse.as_of(LAST_WATERMARK).dimensions)
    plan = plan_of(delta.get_changed_customers(unchanged, LAST_WATERMARK))
    assert re.search(r"f_order\.parquet.*PushedFilters.*GreaterThan\(load_dttm,", plan)


def test_changed_members_above_limit_are_not_broadcast(warehouse, plan_of, monkeypatch):
    monkeypatch.setattr(delta, "MAX_BROADCAST_IDS", 1)
    plan = plan_of(delta.get_changed_orders(warehouse, LAST_WATERMARK))
    assert "Broadcast" not in plan
    # Facts are still filtered by ID before any dimension attributes are joined.
    joins_above_facts = re.findall(
        r"Join.*(Inner|LeftOuter)", plan.split("f_order.parquet")[0]
    )
    assert joins_above_facts == ["Inner"] * 3 + ["LeftOuter"] * 3


@pytest.mark.parametrize("changed_only", [False, True])
def test_upsert_scans_source_and_target_once(
    spark, small_dir, warehouse, plan_of, changed_only
):
    source_df = deduplicate_members(read_table(spark, small_dir, S1_ORDERS), CUSTOMER)
    target_df = warehouse.dimensions[CUSTOMER]
    plan = plan_of(upsert_outcomes(target_df, source_df, CUSTOMER, changed_only))
    assert plan.count("FileScan") == 2
    assert "SinglePartition" not in plan


def test_top_per_group_applies_limit_before_shuffle(warehouse, plan_of):
    plan = plan_of(top_per_group(warehouse.facts, ["order_status"], ["order_id"], 10))
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan)
