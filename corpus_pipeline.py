"""Corpus preprocessing pipeline: language filter, line and document dedup, decontamination, BPE.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All stages except the last return the ``documents`` schema and drop any extra columns. Empty
input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.llm import bpe
from stallbook.llm.decontamination import decontaminate
from stallbook.llm.documents import WORD_PATTERN, read_table, eager_shuffle_cleanup
from stallbook.llm.language import filter_by_language, learn_profiles
from stallbook.llm.line_dedup import dedup_lines
from stallbook.llm.queries import load_default_vocabulary
from stallbook.llm.simhash import drop_near_duplicates
from stallbook.llm.stages import row_counts, run_with_checkpoints
from stallbook.scratch import materialize, staged
from stallbook.session import build_session

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter to the languages learned from labeled documents and fill in missing ``lang`` values.

    Drops documents whose text is null or has no letters. If no document has a ``lang`` label,
    the result is empty.
    """
    docs = docs.select(*COLUMNS)
    filtered_docs = filter_by_language(docs, learn_profiles(docs))
    return filtered_docs.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *COLUMNS
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, recompute ``n_chars``, and drop documents that lose all their words."""
    has_removed_lines = F.col("n_exact") + F.col("n_near") > 0
    return (
        dedup_lines(docs.select(*COLUMNS))
        .where(~has_removed_lines | F.col("text").rlike(WORD_PATTERN))
        .withColumn(
            "n_chars",
            F.when(has_removed_lines, F.length("text")).otherwise(F.col("n_chars")),
        )
        .select(*COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of SimHash near duplicates."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a passage from the ``benchmark`` table. Null texts are kept."""
    return decontaminate(docs.select(*COLUMNS), read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids`` (none for null text) and the SHA-256 of the decoded bytes."""
    return bpe.round_trip(docs, load_default_vocabulary()).selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each result to the shared directory as Parquet.

    A stage's files are deleted once the next stage has written its output.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with eager_shuffle_cleanup(spark), ExitStack() as staged_outputs:
        for _, stage in intermediate_stages:
            with staged_outputs.pop_all():
                docs = staged_outputs.enter_context(staged(stage(spark, docs, sf_dir)))
        return materialize(final_stage(spark, docs, sf_dir))


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline, checkpoint each stage, and show the row count per stage.

    To resume an interrupted run, rerun it with the same output directory.
    """
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder to write a table per stage to"
    )
    args = parser.parse_args(arguments)
    spark = build_session("corpus-pipeline")
    row_counts(run_with_checkpoints(spark, STAGES, args.data, args.output)).show(
        truncate=False
    )


if __name__ == "__main__":
    main()
