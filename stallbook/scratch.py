"""Materialize reused intermediate results to the cluster's shared storage.

Unlike cached DataFrames, these survive executor loss and their size is known to the planner. Spark
also neither splits skewed partitions nor coalesces small ones in the last stage of a cached plan.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from stallbook.files import ManagedDirectory
from stallbook.session import small_tasks

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
COMPRESSION = "zstd"


@cache
def _create_local_temp_dir() -> str:
    return "file://" + tempfile.mkdtemp(prefix="stallbook-")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temp directory only in local mode."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return _create_local_temp_dir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def _write_and_read(
    rows: DataFrame, folder: ManagedDirectory, spark: SparkSession
) -> DataFrame:
    path = f"{folder.qualified()}/rows"
    rows.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to truncate lineage; the files are deleted on application exit."""
    spark = rows.sparkSession
    folder = ManagedDirectory(spark, new_scratch_path(spark, "stage"))
    folder.remove_at_exit()
    return _write_and_read(rows, folder, spark)


def materialize_in_small_tasks(rows: DataFrame) -> DataFrame:
    """Run :func:`materialize` in small tasks, for aggregations with nearly one group per fact."""
    with small_tasks(rows):
        return materialize(rows)


def iterate_until(
    rows: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    until: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` until the ``until`` predicate holds. Only the latest result stays on disk."""
    spark, previous_folder = rows.sparkSession, None
    while True:
        folder = ManagedDirectory(spark, new_scratch_path(spark, "stage"))
        folder.remove_at_exit()
        rows = _write_and_read(rows, folder, spark)
        if previous_folder:
            previous_folder.remove()
        if until(rows):
            return rows
        rows, previous_folder = step(rows), folder


@contextmanager
def staged(rows: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Materialize ``rows``, read them back with ``spark`` and delete the files on context exit."""
    spark = spark or rows.sparkSession
    folder = ManagedDirectory(spark, new_scratch_path(spark, "stage"))
    try:
        yield _write_and_read(rows, folder, spark)
    finally:
        folder.remove()
