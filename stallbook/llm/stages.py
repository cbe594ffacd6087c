"""Checkpointed corpus pipelines: an interruption, even a full crash, loses at most one stage."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_hexdigest

from stallbook.llm.documents import read_table, eager_shuffle_cleanup
from stallbook.operators.joins import union_all
from stallbook.schemas import TableSpec
from stallbook.sources.tables import Table

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_with_checkpoints(
    spark: SparkSession, stages: Sequence[Stage], input_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Chain ``stages`` over the ``documents`` table and return it with each stage's result.

    Each result is checkpointed in ``output_dir`` as a table named after its stage and reused on
    later runs. Tables are tagged with ``input_dir`` and their stage lineage, so checkpoints from
    another corpus or pipeline are ignored. Use a new ``output_dir`` if the files or code change.
    """
    docs = read_table(spark, input_dir, "documents")
    tag = input_dir.rstrip("/")
    results = {"documents": docs}
    for name, stage in stages:
        tag = xxh3_64_hexdigest(f"{tag}/{name}".encode())
        checkpoint = Table(spark, output_dir, TableSpec(name, ()))
        if not _paths_for_tag(checkpoint, tag):
            with eager_shuffle_cleanup(spark):
                result = stage(spark, docs, input_dir)
                Table(spark, output_dir, TableSpec(name, tuple(result.schema))).replace(
                    result, tag
                )
        results[name] = docs = spark.read.parquet(*_paths_for_tag(checkpoint, tag))
    return results


def row_counts(results: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``n_rows`` for each ``stage`` in ``results``, in pipeline order."""
    counts = (
        df.agg(
            F.lit(step).alias("step"),
            F.lit(name).alias("stage"),
            F.expr("count(*) n_rows"),
        )
        for step, (name, df) in enumerate(results.items())
    )
    return union_all(counts).orderBy("step")


def _paths_for_tag(table: Table, tag: str) -> list[str]:
    return [version.path for version in table.versions() if version.tag == tag]
