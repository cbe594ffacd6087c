"""Near-duplicate detection with SimHash and an inverted index of fingerprint bytes.

Fingerprints within Hamming distance ``k`` match in at least ``8 - k`` of their eight bytes. Each
distinct fingerprint is indexed by its (position, byte) pairs. Candidate pairs from a posting list
go through a count filter, and only those with ``8 - k`` or more matching bytes are verified.

A byte has only 256 values, so the number of pairs per posting list is quadratic in corpus size.
Each list is therefore repeatedly intersected with the lists of later positions until it is short,
which raises the match count of all its pairs at once. Candidate pairs are generated only from
short lists, and no pair that could pass the count filter is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stallbook.llm.arrays import slice_batches
from stallbook.llm.documents import (
    DOCUMENT_KEY,
    key_columns,
    deduplicate_by_key,
    document_sort_key,
)
from stallbook.operators.graphs import connected_components
from stallbook.operators.joins import lookup_join, union_all
from stallbook.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_BYTES = 8
_SHINGLES_PER_BATCH = 1 << 15
_POSTINGS_PER_BATCH = 1 << 14


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of a text as a long: the bitwise majority of XXH64 shingle hashes.

    Only ASCII letters are lowercased. A text shorter than ``shingle_words`` is treated as a single
    shingle. A null text, or one with no words, has fingerprint zero.
    """

    def simhash_batch(texts: pa.Array) -> pa.Array:
        values = (_simhash(text.as_py() or b"", shingle_words) for text in texts)
        return pa.array(np.frombuffer(b"".join(values), np.int64))

    text = F.col(text) if isinstance(text, str) else text
    return F.arrow_udf(simhash_batch, "long")(text.cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row, dropping other columns.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. All texts with no words share
    one group. Duplicate rows are preserved. A row with a null id is assigned to its group but is
    ignored when choosing the component id.
    """
    members = _assign_groups(docs, shingle_words, max_distance)
    group_ids = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return lookup_join(members, group_ids, ["group"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per :func:`near_duplicate_groups` group, by smallest id."""
    members = _assign_groups(docs, shingle_words, max_distance)
    key_counts = members.groupBy("group", *DOCUMENT_KEY).agg(
        F.count("*").alias("copies")
    )
    canonical = key_counts.groupBy("group").agg(
        F.min(document_sort_key("copies")).alias("leader")
    )
    return deduplicate_by_key(docs, canonical.select("leader.*"))


def fingerprint_components(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, max_list_size: int = 512
) -> DataFrame:
    """Map each non-root ``fingerprint`` to its ``root``, the smallest one in its component.

    ``max_list_size`` limits the size of the posting lists that are compared pairwise. It trades
    indexing work against verification work and does not affect the result.
    """
    if not 0 <= max_distance <= _BYTES - 2:
        raise ValueError(f"max_distance must lie between 0 and {_BYTES - 2}")
    distinct = fingerprints.select("fingerprint").distinct()
    lists = _build_posting_lists(distinct, max_distance, max_list_size)
    edges = lists.mapInArrow(
        partial(_verify_candidates, max_distance), "node long, root long"
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    hashed = materialize(
        docs.select(
            *key_columns(), fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    joined = lookup_join(
        hashed, fingerprint_components(hashed, max_distance), ["fingerprint"], "left"
    )
    return joined.selectExpr(
        *DOCUMENT_KEY, "fingerprint", "ifnull(root, fingerprint) AS `group`"
    )


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _build_posting_lists(
    fingerprints: DataFrame, max_distance: int, max_list_size: int
) -> DataFrame:
    """Build short posting lists so that any pair with enough matching bytes shares at least one."""

    def extend_index_key(postings: DataFrame, n_shared: int) -> DataFrame:
        # A near-duplicate pair can skip at most as many positions as it has differing bytes.
        next_position = F.explode(
            F.sequence(F.col("position") + 1, F.lit(n_shared + max_distance))
        )
        return (
            postings.select("fingerprint", "mask", next_position.alias("position"))
            .withColumn("mask", F.expr("mask | shiftleft(255L, 8 * position)"))
            .withColumn("bytes", F.expr("fingerprint & mask"))
        )

    oversized = extend_index_key(
        fingerprints.selectExpr("*", "0L AS mask", "-1 AS position"), 0
    )
    short_lists = []
    for n_shared in range(1, _BYTES - max_distance):
        postings = extend_index_key(oversized, n_shared)
        lengths = postings.groupBy("bytes", "mask").agg(F.count("*").alias("length"))
        postings = materialize(
            lookup_join(postings, lengths.where("length > 1"), ["bytes", "mask"])
        )
        short_lists.append(postings.where(F.col("length") <= max_list_size))
        oversized = postings.where(F.col("length") > max_list_size)
        if oversized.isEmpty():
            break

    # Split lists still oversized at the required match count into blocks, and group by block pair.
    return (
        union_all([*short_lists, oversized])
        .withColumn("blocks", F.ceil(F.col("length") / max_list_size))
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), "blocks"))
        .withColumn("other", F.expr("explode(sequence(0, blocks - 1))"))
        .groupBy("bytes", "mask", F.least("own", "other"), F.greatest("own", "other"))
        .agg(F.collect_list("fingerprint").alias("fingerprints"))
        .select("fingerprints")
    )


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Filter each list's pairs by matching bytes, then by Hamming distance; yield star edges."""
    for batch in slice_batches(batches, "fingerprints", _POSTINGS_PER_BATCH):
        lengths = batch["fingerprints"].value_lengths().to_numpy()
        values = batch["fingerprints"].flatten().to_numpy()
        list_ends = np.repeat(np.cumsum(lengths), lengths)
        indices = np.arange(len(values))
        edges = [np.empty((2, 0), np.int64)]
        for offset in count(1):
            indices = indices[indices + offset < list_ends[indices]]
            if not len(indices):
                break
            left = values[indices]
            right = values[indices + offset]
            same_bytes = left.view(np.uint8) == right.view(np.uint8)
            is_candidate = (
                np.bitwise_count(same_bytes.view(np.uint64)) >= _BYTES - max_distance
            )
            pairs = np.stack([left[is_candidate], right[is_candidate]])
            distances = np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
            edges.append(pairs[:, distances <= max_distance])
        yield _to_star_edges(np.concatenate(edges, axis=1))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Return one edge from each ``node`` to its ``root``, the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (unmerged := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, unmerged.max(axis=0), unmerged.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[unmerged]
    return pa.record_batch({"node": nodes, "root": nodes[roots]})
