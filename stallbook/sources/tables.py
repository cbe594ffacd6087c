"""Versioned Parquet tables with atomic writes.

Each write goes to a new numbered folder, which is validated and then committed with ``_SUCCESS``::

    f_order/00000001-snapshot/        all rows
    f_order/00000002-merge/           only the rows that a load inserted, updated or removed
    f_order/00000003-merge-facts7/    the same, tagged by the micro-batch that wrote it

Nothing is overwritten or deleted, so a failed job leaves the table unchanged, and a DataFrame
stays pinned to the version it was read from. Concurrent writers are not supported.

For tables with surrogate ids, each folder records the id high-water marks, and compaction records
which versions inserted and last changed each row, so both survive the cleanup of old folders.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stallbook.files import StoragePath
from stallbook.operators.bitmaps import build_bitmaps, in_bitmap
from stallbook.operators.ids import greatest_ids, require_unique_ids
from stallbook.operators.joins import filter_join_by_id, union_all
from stallbook.operators.merge import ACTION, INSERTED, KEPT, REMOVED, UPDATED
from stallbook.schemas import BIGINT, TEXT, Dimension, TableSpec
from stallbook.scratch import COMPRESSION

EMPTY = "empty"
LINK = "link"
SNAPSHOT = "snapshot"
APPEND = "append"
MERGE = "merge"

# Compact when there are too many pending writes, or merges are large relative to the base version.
MAX_PENDING_MERGES = 50
MAX_PENDING_SHARE = 0.25
SMALL_PENDING_BYTES = 256 * 2**20

# Spark broadcasts tiny merges automatically. For larger ones, count the keys before broadcasting.
TINY_PENDING_BYTES = 10 * 2**20
MAX_BROADCAST_KEYS = 2_000_000

_FOLDER_NAME = re.compile(r".*/(\d{8})-([a-z]+)(?:-([^/]+))?")


@dataclass(frozen=True, order=True)
class Version:
    """Metadata for a single write to a table."""

    number: int
    path: str
    kind: str
    tag: str | None = None


class Table:
    """A versioned table ``spec`` in ``folder``. An existing ``<name>.parquet`` is its version 0.

    Tagged writes are idempotent: a write is skipped if its ``tag`` is already committed.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.path = f"{folder.rstrip('/')}/{spec.name}"
        self._scanned_ids: dict[str, int] = {}

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        unversioned_path = f"{self.path}.parquet"
        initial = (
            [Version(0, unversioned_path, SNAPSHOT)]
            if self._file(unversioned_path).exists()
            else []
        )
        return initial + self._folders("/_SUCCESS")

    def version(self) -> int:
        """Return the latest committed version number."""
        return max((version.number for version in self.versions()), default=0)

    def superseded(self) -> list[str]:
        """List folders eligible for cleanup: all before the active versions, even failed writes."""
        oldest_active = min(
            (version.number for version in _get_active_versions(self.versions())),
            default=0,
        )
        return [
            version.path
            for version in self._folders()
            if version.number < oldest_active
        ]

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table was never written."""
        active = _get_active_versions(self.versions())
        if not _merges(active):
            return self._scan(active, self.spec.schema)
        return self._surviving(active).drop(ACTION, "_version")

    def read_with_actions(self, since: int, stored_id: str = "stored_id") -> DataFrame:
        """Return current rows, marked 'inserted', 'updated' or 'kept' by merges after ``since``.

        The ``stored_id`` column holds the id of each row that existed before those merges.
        """
        id_column = self.spec.id
        active = _get_active_versions(self.versions())
        rows = self._surviving(active)
        action = F.when(F.col("_version") > since, F.col(ACTION)).otherwise(KEPT)
        recent = self._with_history(
            [version for version in active if version.number > since]
        )
        if len(recent) > 1 or recent != _merges(recent):
            # A row inserted by one merge and updated by another still counts as inserted.
            # Older rows need no history lookup, but cannot be identified after a compaction.
            is_recent = (
                F.col("_version") > since if recent == _merges(recent) else F.lit(True)
            )
            with_history = rows.where(is_recent).join(
                self._history(recent), id_column, "left"
            )
            rows = with_history.unionByName(
                rows.where(~is_recent), allowMissingColumns=True
            )
            action = F.when(F.col("inserted_by") > since, INSERTED)
            action = action.when(F.col("changed_by") > since, UPDATED).otherwise(KEPT)
        existing_id = F.when(action != INSERTED, F.col(id_column))
        return rows.select(
            *self.spec.columns, existing_id.alias(stored_id), action.alias(ACTION)
        )

    def read_unmerged(self) -> DataFrame:
        """Return both current and superseded rows, avoiding the join that applies merges."""
        return self._written(_get_active_versions(self.versions())).drop(
            ACTION, "_version"
        )

    def greatest_ids(self) -> dict[str, int]:
        """Return the high-water mark of each id column; ids above it have never been used."""
        versions = self.versions()
        if not versions:
            return dict.fromkeys(self.spec.ids, 0)
        if metadata_path := self._note(versions[-1], "_greatest_ids"):
            return json.loads(self._file(metadata_path).read_text())
        self._scanned_ids = self._scanned_ids or greatest_ids(
            self.read_unmerged(), *self.spec.ids
        )
        return self._scanned_ids

    def last_id(self, *referencing_tables: Table) -> int:
        """Return the id high-water mark across this table and ``referencing_tables``."""
        return max(
            table.greatest_ids()[self.spec.id] for table in (self, *referencing_tables)
        )

    def create(self) -> None:
        """Create or reset the table with its declared schema and no rows."""
        self._write(EMPTY, self._scan([], self.spec.schema))

    def start_from(self, source: Table, rows: DataFrame | None = None) -> None:
        """Initialize with the id high-water marks of ``source`` and its data, or ``rows`` if given.

        Source data in a single location is linked, not copied, and must remain until compaction.
        """
        active = _get_active_versions(source.versions())
        if rows is not None or len(active) != 1 or _merges(active):
            self._save(
                self._next(SNAPSHOT), source.read() if rows is None else rows, source
            )
            return
        folder = self._next(LINK).path
        target = self._file(source._location(active[0]))
        self._file(f"{folder}/_target").write_text(target.qualified())
        self._file(f"{folder}/_SUCCESS").write_text("")

    def replace(self, rows: DataFrame, tag: str | None = None) -> None:
        """Replace the table's contents with ``rows``."""
        self._write(SNAPSHOT, rows, tag)

    def append(self, rows: DataFrame, tag: str | None = None) -> None:
        """Append ``rows`` to a table without a merge key."""
        if self.spec.merge_key:
            raise ValueError(f"{self.spec.name} has a merge key: merge into it")
        self._write(APPEND, rows, tag)
        self._compact_if_due()

    def merge(self, changes: DataFrame, tag: str | None = None) -> DataFrame:
        """Apply ``changes`` according to their ``action`` column and return them as written.

        Rows marked 'updated' or 'removed' supersede all existing rows with the same merge key.
        Rows marked 'inserted' or 'updated' are added.
        """
        if not self.spec.merge_key:
            raise ValueError(f"{self.spec.name} has no merge key: append to it")
        version = self._write(MERGE, changes, tag)
        self._compact_if_due()
        return self._changes([version]).drop("_version")

    def compact(self, sort: bool = True) -> None:
        """Rewrite the current rows as a single snapshot that any Parquet reader can load.

        Setting ``sort`` enables file skipping on reads, at the cost of a full table shuffle.
        """
        active = _get_active_versions(self.versions())
        if len(active) < 2 and not any(
            version.kind in (MERGE, LINK) for version in active
        ):
            return
        rows = self.read()
        if sort and (sort_columns := (*self.spec.clustered_by, *self.spec.merge_key)):
            rows = rows.orderBy(*sort_columns)
        history_versions = self._with_history(active) if self.spec.ids else []
        # Carry the tag over so a replayed batch is still detected after old folders are deleted.
        version = self._next(SNAPSHOT, active[-1].tag)
        self._save(
            version,
            rows,
            self,
            self._history(history_versions) if history_versions else None,
        )

    def _compact_if_due(self) -> None:
        base, *pending = _get_non_empty_versions(_get_active_versions(self.versions()))
        merge_bytes = sum(map(self._size, _merges(pending)))
        is_large = (
            merge_bytes > SMALL_PENDING_BYTES
            and merge_bytes > MAX_PENDING_SHARE * self._size(base)
        )
        if is_large or len(pending) > MAX_PENDING_MERGES:
            self.compact(sort=bool(self.spec.clustered_by))

    def _with_history(self, versions: list[Version]) -> list[Version]:
        compacted = [
            v for v in versions if v.kind == SNAPSHOT and self._note(v, "_history")
        ]
        return compacted + _merges(versions)

    def _history(self, versions: list[Version]) -> DataFrame:
        """Return the ``inserted_by`` and ``changed_by`` version numbers per id in ``versions``."""
        upserts = self._changes(_merges(versions)).where(F.col(ACTION) != REMOVED)
        version_columns = {
            "inserted_by": F.when(F.col(ACTION) == INSERTED, F.col("_version")),
            "changed_by": F.col("_version"),
        }
        history_dfs = [
            upserts.withColumns(version_columns).select(self.spec.id, *version_columns)
        ]
        reader = self.spark.read.schema(history_dfs[0].schema)
        history_dfs += [
            reader.parquet(f"{v.path}/_history/rows")
            for v in versions
            if v.kind != MERGE
        ]
        return (
            union_all(history_dfs)
            .groupBy(self.spec.id)
            .agg(*(F.max(c).alias(c) for c in version_columns))
        )

    def _surviving(self, versions: list[Version]) -> DataFrame:
        rows = self._written(versions).where(F.col(ACTION) != REMOVED)
        pending_merges = _merges(_get_non_empty_versions(versions)[1:])
        if not pending_merges:
            return rows
        changes = self._changes(pending_merges).where(F.col(ACTION) != INSERTED)
        if (
            not self.spec.ids
            or sum(map(self._size, pending_merges)) <= TINY_PENDING_BYTES
        ):
            return self._not_displaced(rows, changes)
        key = self.spec.merge_key[0]
        if key != self.spec.id or isinstance(self.spec, Dimension):
            # Dimension members of any age can change, so changes span the entire id range.
            bitmaps = build_bitmaps(
                changes, key, F.col("_version").alias("_changed_by")
            )
            if bitmaps.count() <= MAX_BROADCAST_KEYS:
                is_superseded = in_bitmap(key) & F.expr("_version < _changed_by")
                return rows.join(F.broadcast(bitmaps), is_superseded, "left_anti")
        return filter_join_by_id(
            rows, changes, key, MAX_BROADCAST_KEYS, self._not_displaced
        )

    def _not_displaced(self, rows: DataFrame, later: DataFrame) -> DataFrame:
        same_key = " AND ".join(
            f"stored.{name} = later.{name}" for name in self.spec.merge_key
        )
        is_superseded = F.expr(f"{same_key} AND stored._version < later._version")
        return rows.alias("stored").join(
            later.alias("later"), is_superseded, "left_anti"
        )

    def _written(self, versions: list[Version]) -> DataFrame:
        base_df = self._scan([v for v in versions if v.kind != MERGE], self.spec.schema)
        annotated_df = base_df.selectExpr(
            "*", f"'{KEPT}' AS {ACTION}", "0L AS _version"
        )
        return (
            annotated_df.unionByName(self._changes(_merges(versions)))
            if _merges(versions)
            else annotated_df
        )

    def _changes(self, merges: list[Version]) -> DataFrame:
        return self._scan(
            merges, self.spec.schema.add(ACTION, TEXT).add("_version", BIGINT)
        )

    def _scan(self, versions: list[Version], schema: StructType) -> DataFrame:
        if paths := [
            self._location(version) for version in _get_non_empty_versions(versions)
        ]:
            return self.spark.read.schema(schema).parquet(*paths)
        null_columns = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema
        )
        return self.spark.range(0).selectExpr(*null_columns).limit(0)

    def _write(self, kind: str, rows: DataFrame, tag: str | None = None) -> Version:
        for version in self.versions() if tag else ():
            if version.tag == tag:
                return version
        version = self._next(kind, tag)
        self._save(version, rows, self)
        return version

    def _save(
        self,
        version: Version,
        rows: DataFrame,
        base_table: Table,
        history: DataFrame | None = None,
    ) -> None:
        columns = [
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.spec.fields
        ]
        if version.kind == MERGE:
            columns += [ACTION, f"{version.number}L AS _version"]
        writer = rows.selectExpr(*columns).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
        writer.parquet(version.path, compression=COMPRESSION)
        if history is not None:
            history.write.parquet(
                f"{version.path}/_history/rows", compression=COMPRESSION
            )
        if self.spec.ids:
            max_ids = self._checked_ids(version, base_table.greatest_ids())
            self._file(f"{version.path}/_greatest_ids").write_text(json.dumps(max_ids))
        self._file(f"{version.path}/_SUCCESS").write_text("")

    def _checked_ids(
        self, version: Version, previous_max_ids: dict[str, int]
    ) -> dict[str, int]:
        if version.kind == EMPTY:
            return previous_max_ids
        rows = self._written([version]).where(F.col(ACTION) != REMOVED)
        is_reused_id = (F.col(ACTION) == INSERTED) & (
            F.col(self.spec.id) <= previous_max_ids[self.spec.id]
        )
        written_max_ids = require_unique_ids(rows, self.spec, is_reused_id)
        return {
            column: max(previous_max_ids[column], written_max_ids[column])
            for column in previous_max_ids
        }

    def _note(self, version: Version, name: str) -> str | None:
        folder = self._location(version)
        path = f"{folder}/{name}"
        return (
            path
            if _FOLDER_NAME.fullmatch(folder) and self._file(path).exists()
            else None
        )

    def _next(self, kind: str, tag: str | None = None) -> Version:
        number = max((version.number for version in self._folders()), default=0) + 1
        name = f"{number:08d}-{kind}" + (f"-{tag}" if tag else "")
        return Version(number, f"{self.path}/{name}", kind, tag)

    def _folders(self, marker: str = "") -> list[Version]:
        paths = self._file(f"{self.path}/*{marker}").matches()
        matches = (_FOLDER_NAME.fullmatch(path.removesuffix(marker)) for path in paths)
        return sorted(Version(int(m[1]), m[0], m[2], m[3]) for m in matches if m)

    def _location(self, version: Version) -> str:
        if version.kind == LINK:
            return self._file(f"{version.path}/_target").read_text()
        return version.path

    def _size(self, version: Version) -> int:
        return self._file(self._location(version)).size()

    def _file(self, path: str) -> StoragePath:
        return StoragePath(self.spark, path)


def _get_active_versions(versions: list[Version]) -> list[Version]:
    """Return the latest self-contained version and all subsequent appends and merges."""
    base_indices = [
        index for index, v in enumerate(versions) if v.kind not in (APPEND, MERGE)
    ]
    return versions[max(base_indices, default=0) :]


def _get_non_empty_versions(versions: list[Version]) -> list[Version]:
    return [version for version in versions if version.kind != EMPTY]


def _merges(versions: list[Version]) -> list[Version]:
    return [version for version in versions if version.kind == MERGE]


def open_existing_table(spark: SparkSession, folder: str, spec: TableSpec) -> Table:
    """Open a table, raising if it is missing so a mistyped path is not read as an empty table."""
    table = Table(spark, folder, spec)
    if not table.versions():
        raise FileNotFoundError(f"no table {spec.name} in {folder}")
    return table


def open_table(
    spark: SparkSession, folder: str, spec: TableSpec, origin: str | None = None
) -> Table:
    """Open the table in ``folder``, initializing it from ``origin`` if it does not exist."""
    table = Table(spark, folder, spec)
    if not table.versions():
        table.start_from(open_existing_table(spark, origin or folder, spec))
    return table


def read_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read an existing table with its declared schema."""
    return open_existing_table(spark, folder, spec).read()


def publish(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``rows`` to the table ``name``, replacing any existing contents, and read it back."""
    table = Table(rows.sparkSession, folder, TableSpec(name, tuple(rows.schema)))
    table.replace(rows)
    return table.read()
