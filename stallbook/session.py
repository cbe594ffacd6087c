"""Spark session configuration and concurrent execution of independent jobs."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from stallbook.files import StoragePath

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Skewed joins rely on these two AQE settings, which are also Spark's defaults.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Avoid sorting the fact table when a dimension's runtime partition sizes are within this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A single load generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Call-site capture and detailed plans only help debugging and slow planning of every stage.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}

# Target compressed bytes per small task, increased if the task count would exceed MAX_TASKS.
TASK_BYTES = 16 * 2**20
MAX_TASKS = 20_000

_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Maps (session, config key) to the original value, followed by each active context's override.
_conf_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_CONF_LOCK = Lock()


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with :data:`SPARK_CONF`. Results do not depend on these settings."""
    settings = {**SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration with ``settings``.

    Concurrent contexts may exit in any order; the last to exit restores the original values.
    """
    token = object()
    try:
        with _CONF_LOCK:
            for key, value in settings.items():
                _conf_overrides.setdefault(
                    (spark, key), {None: spark.conf.get(key, None)}
                )[token] = value
                spark.conf.set(key, value)
        yield
    finally:
        with _CONF_LOCK:
            for key in settings:
                if token in _conf_overrides.get((spark, key), ()):
                    _remove_conf_override(spark, key, token)


def _remove_conf_override(spark: SparkSession, key: str, token: object) -> None:
    del _conf_overrides[spark, key][token]
    *previous_values, value = _conf_overrides[spark, key].values()
    if not previous_values:
        del _conf_overrides[spark, key]
    if value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily cap partition sizes so the task count scales with the input size of ``rows``.

    Spark sizes tasks by compressed bytes. Fact rows compress so well that a default-sized task
    reads millions of them, so sorts and hash tables cause memory pressure and spill. Existing
    settings are preserved if they already produce smaller partitions.
    """
    spark = rows.sparkSession
    paths = {re.sub(r"/part-[^/]*$", "", unquote(file)) for file in rows.inputFiles()}
    input_bytes = sum(StoragePath(spark, path).size() for path in paths)
    # Shuffle data is about twice the size of the same rows in Parquet.
    shuffle_bytes = 2 * input_bytes
    task_bytes = max(TASK_BYTES, shuffle_bytes // MAX_TASKS)
    settings = {
        key: min(task_bytes, _parse_bytes(spark.conf.get(key)))
        for key in _PARTITION_SIZE_KEYS
    }
    current_partitions = spark.conf.get(
        _INITIAL_PARTITIONS_KEY, None
    ) or spark.conf.get("spark.sql.shuffle.partitions")
    settings[_INITIAL_PARTITIONS_KEY] = max(
        int(current_partitions), shuffle_bytes // task_bytes
    )
    with configured(spark, {key: str(value) for key, value in settings.items()}):
        yield


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order.

    If a job fails, its exception is raised after all other jobs have finished.
    """
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(wrap_target(job)) for job in jobs]
    return [future.result() for future in futures]
