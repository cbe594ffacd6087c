"""Skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

_ID_RANGES = 4096
_KEY_BUCKETS = 4096

# A key with more rows than this is worth splitting over several tasks.
HOT_KEY_ROWS = 10_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df``, which may be heavily skewed on ``join_keys``, to an unskewed ``lookup_df``.

    Spark broadcasts a small side, and otherwise splits a hot key across tasks. It skips this skew
    optimization when the join shares its partitioning with an adjacent aggregation or join, which
    is typical for a table grouped by ``join_keys``. To force dedicated shuffles, the join compares
    the bitwise complement of an id or the hash of any other key.

    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'.
    """
    key_aliases = {column: f"_lookup_{column}" for column in join_keys}
    key_exprs = [
        [f"`{name}`" for name in names] for names in (key_aliases, key_aliases.values())
    ]
    if lookup_df.schema[join_keys[0]].dataType == LongType():
        key_exprs = [[f"~{first}", *rest] for first, *rest in key_exprs]
    elif all(
        df.schema[column].dataType == lookup_df.schema[column].dataType
        for column in join_keys
    ):
        key_exprs = [[f"xxhash64({', '.join(exprs)})", *exprs] for exprs in key_exprs]
    else:
        raise TypeError(
            f"{join_keys} must have the same types on both sides of a lookup"
        )
    equality_op = "<=>" if nulls_match else "="
    join_condition = " AND ".join(
        f"{left} {equality_op} {right}" for left, right in zip(*key_exprs)
    )
    joined_df = df.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    )
    return joined_df.drop(*key_aliases.values())


def match_stored(
    incoming_df: DataFrame, stored_df: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the matched and unmatched rows of a left join from ``incoming_df`` to a large table.

    ``incoming_df`` must have one row per key. Matched rows carry the table's non-key columns in
    the ``stored`` struct. A plain left join could neither broadcast a small batch nor split a hot
    key in the table, so the table is only used in an inner join, which supports both.
    """
    matched_df = lookup_join(
        _pack_stored_columns(stored_df, join_keys), incoming_df, join_keys
    )
    # Read every column of the join so that both outputs reuse its shuffles.
    unmatched_df = (
        incoming_df.unionByName(matched_df, allowMissingColumns=True)
        .groupBy(*incoming_df.columns)
        .agg(F.count("stored").alias("_matches"))
        .where("_matches = 0")
        .drop("_matches")
    )
    return matched_df, unmatched_df


def left_join_stored(
    incoming_df: DataFrame, stored_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return both outputs of :func:`match_stored` combined; ``stored`` is null for unmatched rows.

    Computing them separately adds shuffles of ``incoming_df``, which only pays off if the table
    has a hot key, so ``stored_df`` is checked for skew first.
    """
    if _has_hot_key(stored_df, join_keys):
        matched_df, unmatched_df = match_stored(incoming_df, stored_df, join_keys)
        return matched_df.unionByName(unmatched_df, allowMissingColumns=True)
    return incoming_df.join(
        _pack_stored_columns(stored_df, join_keys), list(join_keys), "left"
    )


def _pack_stored_columns(stored_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    value_cols = [column for column in stored_df.columns if column not in join_keys]
    return stored_df.select(*join_keys, F.struct(*value_cols).alias("stored"))


def _has_hot_key(df: DataFrame, join_keys: Sequence[str]) -> bool:
    # Counting by hash bucket keeps the shuffle small; a hot key still shows as an oversized bucket.
    bucket = F.pmod(F.xxhash64(*join_keys), F.lit(_KEY_BUCKETS))
    counts = [
        count
        for _, count in df.dropna(subset=list(join_keys))
        .groupBy(bucket)
        .count()
        .collect()
    ]
    return max(counts, default=0) > sum(counts) / _KEY_BUCKETS + HOT_KEY_ROWS


def filter_join_by_id(
    df: DataFrame,
    filter_df: DataFrame,
    id_column: str,
    max_broadcast_rows: int,
    join_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``join_fn``, a semi or anti join on ``id_column``, without shuffling older rows.

    Ids are assigned in ascending order and most changes affect recent rows. The lowest ids of
    ``filter_df``, up to ``max_broadcast_rows`` rows, are therefore broadcast, and only rows of
    ``df`` with higher ids are shuffled. Ids must not be null.
    """
    ids = F.col(id_column)
    min_id, max_id = filter_df.agg(
        F.zeroifnull(F.min(ids)), F.zeroifnull(F.max(ids))
    ).first()
    id_range = F.expr(f"{id_column} div {(max_id - min_id) // _ID_RANGES + 1}")
    range_stats = filter_df.groupBy(id_range).agg(F.min(ids), F.count("*")).collect()
    cumulative_count = 0
    for _, first_id, count in sorted(range_stats):
        cumulative_count += count
        if cumulative_count > max_broadcast_rows:
            older_df = join_fn(
                df.where(ids < first_id), F.broadcast(filter_df.where(ids < first_id))
            )
            return older_df.unionByName(join_fn(df.where(ids >= first_id), filter_df))
    return join_fn(df, F.broadcast(filter_df))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
