"""Merge duplicate customers that share a business key into one dimension member."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.keys import complete
from stallbook.mart.refresh import recompute_customers
from stallbook.mart.store import MartStore
from stallbook.operators.joins import lookup_join
from stallbook.operators.merge import ACTION, REMOVED, UPDATED
from stallbook.operators.ranking import max_row_per_key
from stallbook.schemas import BIGINT, CUSTOMER, FACT, LOAD_TIME, TableSpec, required
from stallbook.scratch import staged
from stallbook.sources.tables import Table
from stallbook.sources.warehouse import WarehouseStore

CUSTOMER_ID_MAP = TableSpec(
    "customer_id_map",
    required(customer_id=BIGINT, survivor_id=BIGINT),
    merge_key=("customer_id",),
)


@dataclass(frozen=True)
class RepairReport:
    """The repaired ``customers``, duplicate-to-survivor ids (``folded``) and pre-repair facts."""

    customers: DataFrame
    folded: DataFrame
    earlier_facts: DataFrame

    def summary(self) -> DataFrame:
        """Return each remaining customer with counts of merged duplicates and reassigned orders."""
        order_counts = self.earlier_facts.groupBy("customer_id").agg(
            F.count("*").alias("own_orders")
        )
        merge_counts = (
            self.folded.join(order_counts, "customer_id", "left")
            .groupBy(F.col("survivor_id").alias("customer_id"))
            .agg(
                F.count("*").alias("merged_members"),
                F.sum("own_orders").alias("moved_orders"),
            )
        )
        return (
            self.customers.join(order_counts, "customer_id", "left")
            .join(merge_counts, "customer_id", "left")
            .fillna(0, ["own_orders", "merged_members", "moved_orders"])
            .select(
                *(column for column in CUSTOMER.columns if column != LOAD_TIME),
                "merged_members",
                (F.col("own_orders") + F.col("moved_orders")).alias("orders"),
                "moved_orders",
            )
        )


def _select_survivors(customers: DataFrame) -> DataFrame:
    """Return the smallest id and the most recently loaded values for each duplicated key."""
    key = CUSTOMER.business_key
    groups = max_row_per_key(
        customers.where(complete(key)),
        key,
        [LOAD_TIME, CUSTOMER.id, *CUSTOMER.attributes],
        F.min(CUSTOMER.id).alias("survivor_id"),
        F.count("*").alias("members"),
    )
    return groups.where(F.col("members") > 1).drop(CUSTOMER.id, "members")


def merge_duplicate_customers(
    customers: Table, facts: Table, id_map: Table
) -> RepairReport:
    """Merge customers with the same name and email into the oldest, and reassign their facts.

    The id map is written first and the dimension last, so facts are never orphaned and an
    interrupted repair can be completed by rerunning it. Load times are preserved, so a mart
    refresh won't detect the changes; see :func:`repair_customers`.
    """
    members = customers.read()
    earlier_facts = facts.read()
    with staged(_select_survivors(members)) as survivors:
        key = CUSTOMER.business_key
        merged_ids = id_map.merge(
            lookup_join(members, survivors.select(*key, "survivor_id"), key)
            .where(F.col(CUSTOMER.id) != F.col("survivor_id"))
            .withColumn(ACTION, F.lit(UPDATED))
        ).drop(ACTION)
        id_update = {CUSTOMER.id: F.col("survivor_id"), ACTION: F.lit(UPDATED)}
        facts.merge(
            lookup_join(earlier_facts, merged_ids, [CUSTOMER.id]).withColumns(id_update)
        )
        removals = merged_ids.withColumn(ACTION, F.lit(REMOVED))
        customers.merge(
            survivors.withColumns(id_update).unionByName(
                removals, allowMissingColumns=True
            )
        )
    return RepairReport(customers.read(), merged_ids, earlier_facts)


def repair_customers(store: WarehouseStore, mart: MartStore) -> RepairReport:
    """Merge duplicate customers, then recompute the mart rows of both duplicates and survivors.

    Every customer in the id map is recomputed, so this also completes a repair that was
    interrupted between the two steps.
    """
    id_map = store.table(CUSTOMER_ID_MAP)
    report = merge_duplicate_customers(store.table(CUSTOMER), store.table(FACT), id_map)
    affected_ids = F.explode(F.array(*CUSTOMER_ID_MAP.columns)).alias(CUSTOMER.id)
    recompute_customers(
        store.read(), mart, id_map.read().select(affected_ids).distinct()
    )
    return report
