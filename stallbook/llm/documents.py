"""Shared helpers for splitting documents into words, keying them and adding result columns.

A document is a row with a ``doc_id`` and a ``text``. Ids should be unique, but this is not assumed:
two rows are the same document only if both id and text match, using null-safe equality.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.operators.joins import lookup_join
from stallbook.scratch import materialize
from stallbook.session import configured

# Words are delimited by ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOCUMENT_KEY = ["doc_id", "text_key"]


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/{name}.parquet")


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 replaced by U+FFFD, so Python can decode it."""
    return F.make_valid_utf8("text").alias("text")


def matches(text: Column | str, pattern: str) -> Column:
    """Return all matches of ``pattern`` in ``text``, or an empty array if ``text`` is null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def record(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def key_columns() -> list[Column]:
    """Return the :data:`DOCUMENT_KEY` column expressions, which identify a document."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_key"),
    ]


def document_sort_key(*tiebreakers: str) -> Column:
    """Build a sort key from :data:`DOCUMENT_KEY`: id (nulls last), text hash, then ``tiebreakers``."""
    return F.struct(F.isnull("doc_id").alias("anonymous"), *DOCUMENT_KEY, *tiebreakers)


def with_results(docs: DataFrame, results: Column) -> DataFrame:
    """Add the fields of the ``results`` struct to ``docs``, replacing columns of the same name."""
    return _unpack_documents(
        docs.select(F.struct("*").alias("document"), results.alias("results"))
    )


def with_findings(docs: DataFrame, findings: DataFrame, results: Column) -> DataFrame:
    """Left join ``findings`` to ``docs``, then add ``results`` as in :func:`with_results`.

    ``findings`` must have at most one row per :data:`DOCUMENT_KEY`. ``results`` may reference the
    ``document`` struct and the columns of ``findings``, which are null for unmatched documents.
    """
    joined = lookup_join(
        _pack_documents(docs), findings, DOCUMENT_KEY, "left", nulls_match=True
    )
    return _unpack_documents(joined.select("document", results.alias("results")))


def exclude_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose :data:`DOCUMENT_KEY` is not in ``keys``."""
    unmatched = lookup_join(
        _pack_documents(docs),
        keys.select(*DOCUMENT_KEY),
        DOCUMENT_KEY,
        "left_anti",
        nulls_match=True,
    )
    return unmatched.select("document.*")


def deduplicate_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each :data:`DOCUMENT_KEY` in ``keys``.

    ``keys`` must include ``copies``, the key's row count in ``docs``. Only duplicated rows are
    grouped, and they are partially aggregated before the shuffle.
    """

    def semi_join_docs(key_subset: DataFrame) -> DataFrame:
        return lookup_join(
            _pack_documents(docs),
            key_subset,
            DOCUMENT_KEY,
            "left_semi",
            nulls_match=True,
        )

    keys = materialize(keys)
    # These keys grow with the corpus, so never broadcast them; a shuffle hash join avoids a sort.
    deduplicated = semi_join_docs(
        keys.where("copies = 1").select(*DOCUMENT_KEY).hint("shuffle_hash")
    )
    duplicate_keys = keys.where("copies > 1").select(*DOCUMENT_KEY)
    if not duplicate_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            semi_join_docs(materialize(duplicate_keys)).dropDuplicates(DOCUMENT_KEY)
        )
    return deduplicated.select("document.*")


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which shuffle files are deleted at job end, not on garbage collection."""
    return configured(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _pack_documents(docs: DataFrame) -> DataFrame:
    return docs.select(*key_columns(), F.struct("*").alias("document"))


def _unpack_documents(df: DataFrame) -> DataFrame:
    document_fields, result_fields = (field.dataType.names for field in df.schema)
    temp_col = "results"
    while temp_col in map(str.lower, document_fields):
        temp_col += "_"
    # The explode blocks predicate pushdown, so a later filter does not recompute the results.
    flattened = df.select("document.*", F.explode(F.array("results")).alias(temp_col))
    return flattened.withColumns(
        {name: F.col(temp_col)[name] for name in result_fields}
    ).drop(temp_col)
