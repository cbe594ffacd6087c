"""The warehouse load: unify the sources, merge the three dimensions, then merge the fact table.

Every step is an atomic keyed merge. A load interrupted at any point can be completed by
rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.dates import timestamp_literal, month_number
from stallbook.operators.ids import staged_with_ids
from stallbook.operators.joins import union_all
from stallbook.operators.merge import (
    ACTION,
    INSERTED,
    UNCHANGED,
    UPDATED,
    overwritten_values,
    build_replacement_changes,
    upsert_outcomes,
)
from stallbook.operators.sieve import possible_matches
from stallbook.plans.members import (
    resolve_surrogate_keys,
    deduplicate_facts,
    deduplicate_members,
)
from stallbook.schemas import (
    CHANGE_LOGS,
    DIMENSIONS,
    FACT,
    FEED,
    LOAD_TIME,
    REJECTED_ORDERS,
    Dimension,
    TableSpec,
)
from stallbook.scratch import materialize, staged
from stallbook.session import run_concurrently
from stallbook.sources.feeds import Extracts, accepted, get_rejected_rows, staged_feed
from stallbook.sources.tables import Table
from stallbook.sources.warehouse import Dimensions, WarehouseStore

logger = logging.getLogger(__name__)

_MAX_GAPS = 50


@dataclass(frozen=True)
class MergeResult:
    """A table's pre-merge snapshot and the rows that the merge matched or inserted."""

    spec: TableSpec
    before: DataFrame
    outcomes: DataFrame

    def counts(self) -> DataFrame:
        """Return one row with the inserted, changed, unchanged and unmatched row counts."""
        stored = "stored"
        actions = self.outcomes.select(ACTION).union(self.before.select(F.lit(stored)))
        inserted, changed, unchanged, total = (
            F.count_if(F.col(ACTION) == action)
            for action in (INSERTED, UPDATED, UNCHANGED, stored)
        )
        return actions.agg(
            F.lit(self.spec.name).alias("table_name"),
            inserted.alias("inserted"),
            changed.alias("changed"),
            unchanged.alias("unchanged"),
            (total - changed - unchanged).alias("unmatched"),
        )


@dataclass(frozen=True)
class LoadReport:
    """Results of a load. ``collapsed_rows`` counts feed rows dropped as fact key duplicates."""

    merges: list[MergeResult]
    collapsed_rows: int

    def counts(self) -> DataFrame:
        """Return one row of :meth:`MergeResult.counts` per table."""
        return union_all(merge.counts() for merge in self.merges)


def upsert(
    table: Table,
    incoming: DataFrame,
    load_time: datetime,
    *,
    changed_only: bool = False,
    last_id: int | None = None,
    within: Column | None = None,
    keys: DataFrame | None = None,
    change_log: Table | None = None,
) -> MergeResult:
    """Upsert one row per business key into ``table``, setting ``load_time`` on written rows.

    With ``changed_only``, stored rows that already have the incoming values are not rewritten.
    New ids are greater than ``last_id``, which defaults to the table's last id. ``within`` is a
    predicate that all incoming keys satisfy; it enables file skipping in the table scan. Stored
    rows are pre-filtered by the incoming keys; pass ``keys`` if it contains all of them and is
    cheaper to read. Values are recorded in ``change_log`` before they are overwritten.
    """
    spec, stored = table.spec, table.read()
    last_id = table.last_id() if last_id is None else last_id
    pruned = stored if within is None else stored.where(within)
    key = spec.business_key
    with (
        possible_matches(pruned, incoming if keys is None else keys, key) as candidates,
        staged_with_ids(
            upsert_outcomes(candidates, incoming, spec, changed_only),
            spec.id,
            key,
            last_id,
        ) as outcomes,
    ):
        outcomes = outcomes.withColumn(LOAD_TIME, timestamp_literal(load_time))
        if change_log:
            _write_change_log(change_log, table, outcomes)
        if changed_only:
            outcomes = materialize(outcomes.drop("old"))
            table.merge(outcomes.where(F.col(ACTION) != UNCHANGED))
        else:
            outcomes = table.merge(outcomes)
    return MergeResult(spec, stored, outcomes)


def _write_change_log(change_log: Table, table: Table, outcomes: DataFrame) -> None:
    # Replace any entries for this version: they come from a load interrupted before its merge.
    version = F.lit(table.version()).alias("version")
    entries = overwritten_values(outcomes, table.spec).select("*", version)
    change_log.merge(
        build_replacement_changes(
            table.spark.range(1, numPartitions=1).select(version), entries
        )
    )


def compute_fact_stats(facts: DataFrame) -> tuple[Column, int]:
    """Return a date predicate covering the deduplicated ``facts``, and the dropped row count."""
    day = F.unix_date("order_created_date")
    measures = F.min(day), F.max(day), F.sum(F.col("feed_rows") - 1)
    months = sorted(
        facts.groupBy(month_number("order_created_date")).agg(*measures).collect()
    )
    # Merge adjacent months into date ranges, splitting only at the largest gaps.
    gaps = {
        index: months[index][0] - months[index - 1][0]
        for index in range(1, len(months))
    }
    splits = sorted(
        index for index in nlargest(_MAX_GAPS, gaps, gaps.get) if gaps[index] > 1
    )
    date_ranges = (
        f"order_created_date BETWEEN date_from_unix_date({months[start][1]})"
        f" AND date_from_unix_date({months[stop - 1][2]})"
        for start, stop in pairwise([0, *splits, len(months)])
        if months
    )
    return F.expr(" OR ".join(date_ranges) or "false"), sum(
        duplicates for *_, duplicates in months
    )


@dataclass(frozen=True)
class WarehouseLoader:
    """Loads a staged ``feed`` into ``store``, setting ``load_time`` on written rows.

    ``changed_only`` skips unchanged rows, which reduces the work of the next refresh.
    """

    store: WarehouseStore
    feed: DataFrame
    last_ids: Mapping[str, int]
    load_time: datetime
    changed_only: bool = False

    @classmethod
    def stage(
        cls,
        extracts: Extracts,
        store: WarehouseStore,
        load_time: datetime,
        changed_only: bool = False,
    ) -> WarehouseLoader:
        """Stage the unified feed so that each later step reads only the columns it needs."""
        table = store.table(FEED)

        def write_feed() -> None:
            with staged_feed(extracts) as feed:
                table.replace(feed)

        _, last_ids = run_concurrently(store.spark, write_feed, store.last_ids)
        return cls(store, table.read(), last_ids, load_time, changed_only)

    def finish(self) -> LoadReport:
        """Run all the steps that follow staging."""
        merges, _ = run_concurrently(
            self.store.spark, self.merge_dimensions, self.quarantine
        )
        # The feed references only the members just matched or inserted, far fewer than are stored.
        members = {spec: merge.outcomes for spec, merge in zip(DIMENSIONS, merges)}
        fact_merge, collapsed_rows = self.merge_facts(members)
        logger.info(
            "%d feed rows collapsed onto another row's fact key", collapsed_rows
        )
        return LoadReport([*merges, fact_merge], collapsed_rows)

    def quarantine(self) -> None:
        """Append rejected feed rows to the quarantine table, skipping those already there."""
        table = self.store.table(REJECTED_ORDERS)
        table.append(get_rejected_rows(self.feed).subtract(table.read()))

    def merge_dimensions(self) -> list[MergeResult]:
        """Merge the three dimensions concurrently."""

        def merge(spec: Dimension) -> MergeResult:
            return self._upsert(spec, deduplicate_members(self.feed, spec), self.feed)

        return run_concurrently(
            self.store.spark, *(partial(merge, spec) for spec in DIMENSIONS)
        )

    def merge_facts(self, members: Dimensions) -> tuple[MergeResult, int]:
        """Merge facts using the written ``members``; return the result and the duplicate count."""
        deduplicated = deduplicate_facts(
            resolve_surrogate_keys(accepted(self.feed), members)
        )
        with staged(deduplicated) as facts:
            date_filter, collapsed_rows = compute_fact_stats(facts)
            return self._upsert(FACT, facts, facts, date_filter), collapsed_rows

    def _upsert(
        self,
        spec: TableSpec,
        incoming: DataFrame,
        keys: DataFrame,
        within: Column | None = None,
    ) -> MergeResult:
        return upsert(
            self.store.table(spec),
            incoming,
            self.load_time,
            changed_only=self.changed_only,
            last_id=self.last_ids[spec.id],
            within=within,
            keys=keys,
            change_log=self.store.table(CHANGE_LOGS[spec]),
        )


def load_warehouse(
    extracts: Extracts,
    store: WarehouseStore,
    load_time: datetime,
    changed_only: bool = False,
) -> LoadReport:
    """Load the four sources into the warehouse."""
    return WarehouseLoader.stage(extracts, store, load_time, changed_only).finish()


def insert_missing_members(
    store: WarehouseStore, feed: DataFrame, load_time: datetime
) -> None:
    """Insert the members of ``feed`` missing from the dimensions, without updating existing ones.

    Intended for old rows, such as quarantined ones, whose addresses must not overwrite newer ones.
    """
    last_ids = store.last_ids()

    def insert_missing(spec: Dimension) -> None:
        table, key = store.table(spec), spec.business_key
        with possible_matches(table.read(), feed, key) as candidates:
            outcomes = upsert_outcomes(
                candidates, deduplicate_members(feed, spec), spec
            )
            new_members = outcomes.where(F.col(ACTION) == INSERTED)
            with staged_with_ids(
                new_members, spec.id, key, last_ids[spec.id]
            ) as members_with_ids:
                table.merge(
                    members_with_ids.withColumn(LOAD_TIME, timestamp_literal(load_time))
                )

    run_concurrently(
        store.spark, *(partial(insert_missing, spec) for spec in DIMENSIONS)
    )
