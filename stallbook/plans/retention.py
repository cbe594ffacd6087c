"""Data retention: purge unreferenced dimension members and erase dormant customers' PII."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.keys import complete, generic_key_columns
from stallbook.mart.constraints import check_constraints
from stallbook.mart.delta import mart_row_counts
from stallbook.mart.store import MartStore
from stallbook.operators.bitmaps import split_by_ids
from stallbook.operators.joins import lookup_join, union_all
from stallbook.operators.merge import ACTION, UPDATED
from stallbook.schemas import (
    BIGINT,
    CRAFTSMAN,
    CUSTOMER,
    DIMENSIONS,
    FACT,
    LOAD_TIME,
    MART,
    MONEY,
    PRODUCT,
    TEXT,
    TIMESTAMP,
    Dimension,
    TableSpec,
    optional,
    required,
)
from stallbook.scratch import materialize
from stallbook.session import run_concurrently
from stallbook.sources.warehouse import WarehouseStore, get_referenced_ids

# Non-key attributes are stored as JSON so that all dimensions can share one archive table.
MEMBER_ARCHIVE = TableSpec(
    "member_archive",
    required(dimension=TEXT, member_id=BIGINT)
    + optional(name=TEXT, detail=TEXT, price=MONEY)
    + required(attributes=TEXT, load_dttm=TIMESTAMP),
    merge_key=("member_id", "dimension"),
)

_PII_COLUMNS = [
    column for column in CUSTOMER.columns if column not in (CUSTOMER.id, LOAD_TIME)
]


def to_archive_schema(
    members: DataFrame, spec: Dimension, *extra_columns: str
) -> DataFrame:
    """Project ``members`` of any dimension onto the archive schema, keeping ``extra_columns``."""
    return members.select(
        F.lit(spec.member).alias("dimension"),
        F.col(spec.id).alias("member_id"),
        *generic_key_columns(spec),
        F.to_json(F.struct(*spec.attributes)).alias("attributes"),
        LOAD_TIME,
        *extra_columns,
    )


def purge_unused_members(store: WarehouseStore) -> None:
    """Move members that no fact references to the archive. Their ids are never reused.

    The archive is written first, so an interrupted purge can be completed by rerunning it. Each
    dimension is then fully rewritten so that its current files contain no purged rows.
    """
    archive_dfs, rewrite_tasks = [], []
    for spec, referenced_ids in get_referenced_ids(store.table(FACT).read()).items():
        retained, purged = split_by_ids(
            store.table(spec).read(), referenced_ids, spec.id
        )
        archive_dfs.append(to_archive_schema(purged, spec))
        rewrite_tasks.append(partial(store.table(spec).replace, retained))
    store.table(MEMBER_ARCHIVE).merge(
        union_all(archive_dfs).withColumn(ACTION, F.lit(UPDATED))
    )
    run_concurrently(store.spark, *rewrite_tasks)


@dataclass(frozen=True)
class ErasureResult:
    """The warehouse and mart after erasure, with PII-free decisions per customer (``verdicts``)."""

    store: WarehouseStore
    mart: MartStore
    verdicts: DataFrame

    def summary(self) -> DataFrame:
        """Return current customers with their erasure decision and before/after mart row counts."""
        counts_after = mart_row_counts(self.mart.rows.read()).toDF(
            CUSTOMER.id, "mart_rows_after"
        )
        return (
            self.store.table(CUSTOMER)
            .read()
            .drop(LOAD_TIME)
            .join(self.verdicts, CUSTOMER.id)
            .join(counts_after, CUSTOMER.id, "left")
            .fillna(0, ["mart_rows_before", "mart_rows_after"])
        )


def erase_dormant_customers(
    store: WarehouseStore, mart: MartStore, cutoff: date, output: str
) -> ErasureResult:
    """Copy the warehouse and mart, erasing the PII of customers dormant since ``cutoff``.

    Accounts with the same name and email are treated as one person, who is dormant if none of the
    accounts has an order on or after ``cutoff``. Their ids and facts are kept, and their mart rows
    are redacted and quarantined, as they would be in a rebuild. Issued ids are never reused.

    Tables retain earlier versions, so the result is written to ``output``, an unused location that
    never contains the erased data. ``store`` and ``mart`` are not modified: afterwards, point the
    jobs at ``output``, compact it, and delete the old directories.
    """
    spark = store.spark
    new_store = WarehouseStore(spark, output)
    new_mart = MartStore(spark, output)
    pii_tables = new_store.table(CUSTOMER), new_mart.rows, new_mart.quarantine
    if any(table.versions() for table in pii_tables):
        raise FileExistsError(
            f"{output} holds customers already, whose data would stay there"
        )

    customers = store.table(CUSTOMER).read()
    mart_rows = mart.rows.read()
    decisions = materialize(
        _get_last_order_dates(customers, store.table(FACT).read())
        .withColumn(
            "erased", F.coalesce(F.col("last_order_date") < cutoff, F.lit(True))
        )
        .join(
            mart_row_counts(mart_rows).toDF(CUSTOMER.id, "mart_rows_before"),
            CUSTOMER.id,
            "left",
        )
    )
    dormant = decisions.where("erased").select(CUSTOMER.id, "erased")

    def redact_pii(df: DataFrame) -> DataFrame:
        masked_columns = {
            name: F.when(F.isnull("erased"), F.col(name)) for name in _PII_COLUMNS
        }
        return df.join(dormant, CUSTOMER.id, "left").withColumns(masked_columns)

    removed = mart_rows.join(dormant, CUSTOMER.id, "left_semi").drop(MART.id)
    quarantined = mart.quarantine.read().unionByName(removed, allowMissingColumns=True)
    migrations = [
        (new_store.table(CUSTOMER), store.table(CUSTOMER), redact_pii(customers)),
        (new_mart.rows, mart.rows, mart_rows.join(dormant, CUSTOMER.id, "left_anti")),
        (
            new_mart.quarantine,
            mart.quarantine,
            check_constraints(redact_pii(quarantined)),
        ),
        *(
            (new_store.table(spec), store.table(spec), None)
            for spec in (CRAFTSMAN, PRODUCT, FACT)
        ),
    ]
    run_concurrently(
        spark, *(partial(new.start_from, old, df) for new, old, df in migrations)
    )
    new_mart.log.replace(mart.log.read())
    return ErasureResult(new_store, new_mart, decisions)


def _get_last_order_dates(customers: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each customer id's ``last_order_date`` across accounts sharing its business key."""
    key = CUSTOMER.business_key
    per_account = facts.groupBy(CUSTOMER.id).agg(
        F.max("order_created_date").alias("own")
    )
    accounts = customers.select(CUSTOMER.id, *key).join(
        per_account, CUSTOMER.id, "left"
    )
    per_person = (
        accounts.where(complete(key)).groupBy(*key).agg(F.max("own").alias("shared"))
    )
    return lookup_join(accounts, per_person, key, "left").select(
        CUSTOMER.id, F.coalesce("shared", "own").alias("last_order_date")
    )
