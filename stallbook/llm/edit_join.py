"""Exact edit-distance self-join using segment partitioning.

``k`` edits leave at least one of a string's ``k + 1`` segments intact. Each string is therefore
indexed by its segments, and probes the indexes for its own length and the ``k`` shorter lengths
with the few substrings that could match an intact segment (Li et al., "Pass-Join", 2011).

Probing is a semi join that shuffles hashes rather than text. Text is fetched only for matched
posting lists and their probes, once per string rather than per pair. Long posting lists are split
into tiles, and candidate pairs are generated only inside the task that verifies a tile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stallbook.llm.arrays import (
    SpanHasher,
    concat_code_points,
    build_list_array,
    mix_bits,
    slice_batches,
)
from stallbook.llm.documents import eager_shuffle_cleanup
from stallbook.llm.edit_distance import MAX_SUPPORTED_EDITS, banded_distances
from stallbook.operators.joins import lookup_join
from stallbook.scratch import materialize, staged

_BYTES_PER_SIGNATURE_BATCH = 1 << 18
_BYTES_PER_TILE = 1 << 20
_PAIRS_PER_VERIFICATION = 1 << 16

# A substitution removes two bigrams and adds two, flipping at most four parity bits.
_PARITIES_PER_EDIT = 4

_SIGNATURE_SCHEMA = (
    "id long, bytes int, parities long, segments array<long>, substrings array<long>"
)


def edit_join(
    strings: DataFrame, max_edits: int, every_pair: bool = True, tile_size: int = 2000
) -> DataFrame:
    """Return pairs of distinct strings within ``max_edits`` as ``earlier``, ``later``, ``distance``.

    ``strings`` has two columns: a string, and a rank of any orderable type that identifies it.
    Strings are deduplicated, keeping the lowest rank, and nulls never match. If ``every_pair`` is
    false, the search stops at a string's first match, so each string with an earlier match appears
    as ``later`` exactly once.

    ``tile_size`` is the approximate per-task limit on the strings from one posting list and,
    separately, on its probes.
    """
    if not 0 <= max_edits <= MAX_SUPPORTED_EDITS:
        raise ValueError(f"max_edits must lie between 0 and {MAX_SUPPORTED_EDITS}")
    spark = strings.sparkSession
    rank_type = strings.schema[1].dataType
    strings = (
        strings.toDF("string", "rank").dropna().withColumn("id", F.xxhash64("string"))
    )
    signatures = strings.drop("rank").mapInArrow(
        partial(_compute_signatures, max_edits), _SIGNATURE_SCHEMA
    )
    with eager_shuffle_cleanup(spark):
        with staged(signatures.distinct()) as staged_signatures:
            tile_members = materialize(
                _assign_tiles(staged_signatures, max_edits, tile_size)
            )
        # The ids grow with the corpus, so never broadcast them. A shuffle hash join avoids a sort.
        candidate_ids = tile_members.select("id").distinct().hint("shuffle_hash")
        candidates = lookup_join(strings, candidate_ids, ["id"], "left_semi")
        texts = materialize(
            candidates.groupBy("id", "string").agg(F.min("rank").alias("rank"))
        )

    tiles = (
        lookup_join(tile_members, texts, ["id"])
        # Tiles are small but CPU-heavy, so fix the partition count to prevent AQE coalescing.
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "tile")
        .groupBy("tile")
        .agg(
            F.sort_array(F.collect_set(F.struct("rank", "string"))).alias("members"),
            F.sum(F.octet_length("string")).alias("bytes"),
        )
    )
    pair_schema = (
        StructType()
        .add("earlier", rank_type)
        .add("later", rank_type)
        .add("distance", "long")
    )
    pairs = tiles.mapInArrow(
        partial(_verify_candidates, max_edits, every_pair), pair_schema
    )
    return pairs.dropDuplicates(None if every_pair else ["later"])


def _assign_tiles(signatures: DataFrame, max_edits: int, tile_size: int) -> DataFrame:
    """Return ``(tile, id)`` rows such that strings within ``max_edits`` share at least one tile."""
    n_salts = F.ceil(
        F.greatest(F.count("*") / tile_size, F.sum("bytes") / _BYTES_PER_TILE)
    )

    def count_salts(postings: DataFrame) -> DataFrame:
        return postings.groupBy("key").agg(n_salts.alias("parts"))

    def build_postings(keys_column: str) -> DataFrame:
        return signatures.selectExpr(
            "id", "bytes", "parities", f"explode({keys_column}) AS key"
        )

    def salt_keys(
        df: DataFrame, salt_counts: DataFrame, salt: Column, how: str
    ) -> DataFrame:
        df = (
            lookup_join(df, salt_counts, ["key"], how)
            .fillna({"parts": 1})
            .withColumn("part", salt)
        )
        return df.withColumn("key", F.xxhash64("key", "part")).drop("parts", "part")

    # Rows on the side being split get one salt; the other side is replicated across all salts.
    id_salt = F.expr("pmod(id, parts)")
    all_salts = F.expr("explode(sequence(0, parts - 1))")
    skewed_keys = materialize(
        count_salts(build_postings("segments")).where("parts > 1")
    )
    index = salt_keys(build_postings("segments"), skewed_keys, id_salt, "left")
    probes = salt_keys(
        build_postings("concat(segments, substrings)"), skewed_keys, all_salts, "left"
    )

    entries = index.selectExpr(
        "key AS entry_key", "id AS entry", "parities AS entry_parities"
    )
    join_condition = F.expr(
        "key = entry_key AND id != entry"
        f" AND bit_count(parities ^ entry_parities) <= {_PARITIES_PER_EDIT * max_edits}"
    )
    matched_probes = materialize(probes.join(entries, join_condition, "left_semi"))
    probe_salt_counts = count_salts(matched_probes)
    probe_side = salt_keys(matched_probes, probe_salt_counts, id_salt, "inner")
    index_side = salt_keys(index, probe_salt_counts, all_salts, "inner")
    return probe_side.union(index_side).selectExpr("key AS tile", "id").distinct()


def _segment_probes(max_edits: int) -> Iterator[tuple[int, int, int]]:
    """Yield ``(length_diff, segment, shift)`` for each probe.

    ``length_diff`` is how much shorter the indexed string is, and ``shift`` is the segment's offset
    from its indexed position. At least one intact segment has no more edits than segments on either
    side of it, which bounds its shift relative to both ends of the string.
    """
    for length_diff in range(max_edits + 1):
        for segment in range(max_edits + 1):
            n_after = max_edits - segment
            for shift in range(
                max(-segment, length_diff - n_after),
                min(segment, length_diff + n_after) + 1,
            ):
                yield length_diff, segment, shift


def _compute_signatures(
    max_edits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each string's index keys (``segments``) and extra probe keys (``substrings``)."""
    length_diff, segment, shift = np.array(list(_segment_probes(max_edits))).T
    is_index_key = (length_diff == 0) & (shift == 0)
    n_segments = max_edits + 1
    for batch in slice_batches(batches, "string", _BYTES_PER_SIGNATURE_BATCH):
        characters, offsets = concat_code_points(batch["string"])
        lengths = np.diff(offsets)[:, None]
        indexed_lengths = lengths - length_diff
        starts = segment * indexed_lengths // n_segments
        widths = (segment + 1) * indexed_lengths // n_segments - starts
        starts += shift
        in_bounds = (
            (indexed_lengths >= 0) & (starts >= 0) & (starts + widths <= lengths)
        )

        hashes = SpanHasher(characters)(
            offsets[:-1, None] + starts * in_bounds, widths * in_bounds
        )
        keys = mix_bits(
            hashes + (indexed_lengths * n_segments + segment).astype(np.uint64)
        ).view(np.int64)
        masks = in_bounds & is_index_key, in_bounds & ~is_index_key
        index_keys, probe_keys = (
            build_list_array(mask.sum(axis=1), keys[mask]) for mask in masks
        )
        yield pa.record_batch(
            {
                "id": batch["id"],
                "bytes": pc.binary_length(batch["string"]),
                "parities": _bigram_parities(characters, offsets).view(np.int64),
                "segments": index_keys,
                "substrings": probe_keys,
            }
        )


def _bigram_parities(characters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each string's bigrams into 64 buckets and return a bitmask of those with odd counts.

    Strings that differ in many of these bits cannot match, even if they share a segment.
    """
    buckets = (characters[:-1] * np.uint32(65599) + characters[1:]) * np.uint32(
        2654435761
    ) >> 26
    prefix_xor = np.zeros(len(characters) + 1, np.uint64)
    np.bitwise_xor.accumulate(np.uint64(1) << buckets, out=prefix_xor[1:-1])
    return (
        prefix_xor[offsets[:-1]] ^ prefix_xor[np.maximum(offsets[1:] - 1, offsets[:-1])]
    )


def _verify_candidates(
    max_edits: int, every_pair: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each tile member with its predecessors, nearest rank first, and yield the matches."""
    for batch in slice_batches(batches, "bytes", _BYTES_PER_TILE):
        tile_sizes = batch["members"].value_lengths().to_numpy()
        ranks, strings = batch["members"].flatten().flatten()
        characters, offsets = concat_code_points(strings)
        parities = _bigram_parities(characters, offsets)
        lengths = np.diff(offsets)
        tile_starts = np.repeat(np.cumsum(tile_sizes) - tile_sizes, tile_sizes)
        active = np.arange(len(strings))
        pending = []
        n_pending = 0
        for lag in count(1):
            active = active[active - lag >= tile_starts[active]]
            hamming_distances = np.bitwise_count(
                parities[active] ^ parities[active - lag]
            )
            candidates = active[hamming_distances <= _PARITIES_PER_EDIT * max_edits]
            candidates = candidates[
                np.abs(lengths[candidates] - lengths[candidates - lag]) <= max_edits
            ]
            pending.append(np.stack([candidates - lag, candidates]))
            n_pending += len(candidates)
            if len(active) and n_pending < _PAIRS_PER_VERIFICATION:
                continue

            pairs, pending, n_pending = np.concatenate(pending, axis=1), [], 0
            distances = banded_distances(characters, offsets, *pairs, max_edits)
            match_indices = np.flatnonzero(distances <= max_edits)
            if not every_pair:
                matched, first_indices = np.unique(
                    pairs[1, match_indices], return_index=True
                )
                active, match_indices = (
                    np.setdiff1d(active, matched),
                    match_indices[first_indices],
                )
            earlier, later = (ranks.take(side) for side in pairs[:, match_indices])
            yield pa.record_batch(
                dict(earlier=earlier, later=later, distance=distances[match_indices])
            )
            if not len(active):
                break
