"""Corpus-wide removal of exact and near-duplicate lines."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.documents import (
    DOCUMENT_KEY,
    key_columns,
    let,
    document_sort_key,
    record,
    eager_shuffle_cleanup,
    with_findings,
)
from stallbook.llm.edit_join import edit_join
from stallbook.operators.joins import lookup_join
from stallbook.operators.projections import select_once
from stallbook.scratch import materialize, staged


def dedup_lines(docs: DataFrame, max_edits: int = 2, min_length: int = 20) -> DataFrame:
    """Remove lines that duplicate an earlier line in the same or any other document.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls last), then by position. Two
    lines are duplicates if they are equal, or if they are within ``max_edits`` and both have at
    least ``min_length`` characters; a few edits can change the meaning of shorter lines. Blank
    lines are always kept.

    Every input row is returned with its deduplicated ``text``, its original ``n_lines``, and the
    counts of removed duplicates in ``n_exact`` and ``n_near``. These overwrite existing columns of
    the same name. Null text has zero lines and stays null, and empty text stays empty. Rows with
    the same id and text are treated as one document and get the same result. Different texts that
    share an id are ordered by their hash.
    """
    lines = (
        select_once(docs, *key_columns(), F.split("text", "\n").alias("lines"))
        .select(*DOCUMENT_KEY, F.posexplode("lines").alias("line_no", "line"))
        .where(F.ltrim("line", F.lit(string.whitespace)) != "")
        .select("line", document_sort_key("line_no").alias("place"))
    )
    long_lines = lines.where(F.length(F.left("line", F.lit(min_length))) == min_length)
    similar_pairs = edit_join(long_lines, max_edits, every_pair=False)
    # Compare 128-bit digests to find exact duplicates without shuffling the text.
    line_digests = lines.select(F.unhex(F.md5("line")).alias("digest"), "place")
    with eager_shuffle_cleanup(docs.sparkSession), staged(line_digests) as line_digests:
        duplicates = materialize(_find_duplicate_lines(line_digests, similar_pairs))

    text = F.col("document.text")
    results = record(
        text=F.when(F.isnull("removed"), text).otherwise(
            _remove_lines(text, F.col("removed"))
        ),
        n_lines=F.coalesce(F.array_size(F.split(text, "\n")), F.lit(0)).cast("long"),
        n_exact=F.coalesce("n_exact", F.lit(0)),
        n_near=F.coalesce("n_near", F.lit(0)),
    )
    return with_findings(docs, duplicates, results)


def _find_duplicate_lines(
    line_digests: DataFrame, similar_pairs: DataFrame
) -> DataFrame:
    """Return ``removed`` line numbers and exact/near counts for each document with duplicates."""
    digest_stats = line_digests.groupBy("digest").agg(
        F.min("place").alias("first"), F.count("*").alias("n")
    )
    exact_duplicates = lookup_join(
        line_digests, digest_stats.where("n > 1"), ["digest"]
    ).where("place != first")
    near_duplicates = similar_pairs.selectExpr("later AS place")
    return (
        near_duplicates.selectExpr("place.*", "false AS exact")
        .unionByName(exact_duplicates.selectExpr("place.*", "true AS exact"))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.collect_set("line_no").alias("removed"),
            F.expr(
                "bigint(size(collect_set(line_no) FILTER (WHERE exact))) AS n_exact"
            ),
            F.expr("count_if(NOT exact) AS n_near"),
        )
    )


def _remove_lines(text: Column, removed_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
        )
        return F.array_join(F.transform(indices, lambda index: lines[index]), "\n")

    return let(F.split(text, "\n"), join_remaining_lines)
