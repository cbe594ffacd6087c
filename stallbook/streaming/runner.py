"""Utilities for reading tables as streams and writing micro-batches exactly once.

Orders can arrive years late and must still be counted, so no job here sets a watermark.

On restart, Spark replays the uncommitted batch with the same rows and batch ID. To be replay-safe,
every write must either be an idempotent keyed merge or carry the batch tag.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stallbook.files import StoragePath
from stallbook.functions.keys import row_hash
from stallbook.schemas import TableSpec
from stallbook.scratch import staged
from stallbook.session import configured
from stallbook.sources.tables import Table

# Approximate micro-batch size when processing a backlog.
MAX_BATCH_BYTES = 128 * 2**30

# State is unbounded without a watermark, so use RocksDB to let it grow beyond the heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_START_LOCK = threading.Lock()
_NUM_BUCKETS = 1024


def read_stream(
    spark: SparkSession,
    base_dir: str,
    spec: TableSpec,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read ``base_dir/<name>.parquet`` as a file stream with the declared schema."""
    if not StoragePath(spark, f"{base_dir}/{spec.name}.parquet").exists():
        raise FileNotFoundError(f"no {spec.name}.parquet in {base_dir}")
    reader = spark.readStream.schema(spec.schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    # The braces make the path a glob, which can match either a single file or a directory.
    return reader.parquet(f"{base_dir}/{{{spec.name}.parquet}}")


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the batch where it first arrives.

    The state store holds row hashes rather than full rows. Rows are first deduplicated within
    their input partition, so a heavily duplicated row does not skew a single task.
    """
    keys = {
        "_digest": row_hash(stream_df.columns),
        "_lane": F.spark_partition_id() % _NUM_BUCKETS,
    }
    partially_deduped_df = stream_df.withColumns(keys).dropDuplicates(
        ["_digest", "_lane"]
    )
    return partially_deduped_df.dropDuplicates(["_digest"]).drop(*keys)


@dataclass(frozen=True)
class StreamRunner:
    """Runs streaming jobs. Their tables and checkpoints live in ``folder`` and must stay together.

    With an ``interval`` such as '1 minute', a job keeps running on that trigger. Otherwise it
    processes the available data and stops, then resumes from its checkpoint on the next start.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.folder, spec)

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, str], None],
        transform_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` with each transformed batch and its batch tag.

        The output of ``transform_batch`` is staged first, so it is computed only once and the
        planner knows its size. Staging also moves it to a session with skew join optimization,
        which Spark disables in the session of a stateful stream.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with staged(transform_batch(batch_df), self.spark) as staged_df:
                write_batch(staged_df, f"{name}{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.folder}/_checkpoints/{name}")
            .trigger(**trigger)
        )
        # A streaming query copies the session config when it starts.
        with _START_LOCK, configured(self.spark, _STATE_STORE_CONF):
            return writer.start()
