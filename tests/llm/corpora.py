"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang) tuples."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns set to 'extra' to test name collisions with a job's own columns."""
    return df.withColumns({name: F.lit("extra") for name in column_names.split()})


def words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    ]


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return " ".join(words(rng, num_words, alphabet)) + "."


def sorted_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return the rows as tuples in a null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("EvalPython", "InArrow", "InPandas"))


def levenshtein(one: str, other: str) -> int:
    costs = list(range(len(other) + 1))
    for i, source_char in enumerate(one, 1):
        previous_costs, costs = costs, [i]
        for j, target_char in enumerate(other):
            indel_cost = min(previous_costs[j + 1], costs[-1]) + 1
            costs.append(
                min(previous_costs[j] + (source_char != target_char), indel_cost)
            )
    return costs[-1]


def apply_random_edits(
    rng: random.Random, text: str, num_edits: int, alphabet: str
) -> str:
    """Apply ``num_edits`` random insertions, deletions or substitutions to ``text``."""
    for _ in range(num_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randint(0, 1) :]
        )
    return text
