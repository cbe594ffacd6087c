"""Exact substring deduplication with a count-min sketch as a prefilter.

Grouping all windows would shuffle several times the size of the corpus, even though most windows
are unique. Instead, three passes run over blocks of documents and reuse a single shuffle:

1. Build a sketch of each block's windows and merge the sketches. A count-min sketch (Cormode and
   Muthukrishnan, 2005) never underestimates, so a window with an estimated count of one is unique.
2. Group the remaining candidate windows by a 128-bit digest of their words. Those that occur only
   once are false positives (the ``acquitted`` column).
3. Remove the words covered by the confirmed duplicate windows.

The sketch must grow with the corpus to avoid saturation, so it is neither collected nor broadcast.
It is sharded, with all counters for a window in one shard and derived from a 32-bit address. A
block's sketch is sparse and is shuffled as a list of addresses, four bytes per window. Each shard
aggregates these into dense counters and returns the possibly duplicated addresses to each block.

Documents are hash-partitioned into blocks by id and text. Rows with the same id and text would
skew a single block, so only one representative (``stands_in``) goes through the passes. The result
for those rows needs no counting, since every one of their windows is a duplicate.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from stallbook.llm.arrays import (
    SpanHasher,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from stallbook.llm.documents import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    key_columns,
    matches,
    exclude_by_key,
)
from stallbook.operators.joins import lookup_join
from stallbook.operators.projections import select_once
from stallbook.scratch import materialize, staged

WINDOW_WORDS = 35

_TEXT_BYTES_PER_BLOCK = 8 << 20
_TEXT_BYTES_PER_SHARD = 24 << 20
_WINDOWS_PER_HASH_BATCH = 1 << 16

# One odd multiplier for each row of the sketch.
_ROW_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)

_SKETCH_SCHEMA = "block long, shard long, addresses array<int>"
_CANDIDATE_SCHEMA = "high long, low long, place long"
_SPAN_TYPE = pa.struct([("first_word", pa.int64()), ("n_words", pa.int64())])
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<first_word: long, n_words: long>>, stands_in boolean"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, counters_per_window: float = 4
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    All occurrences are removed, within and across documents. A duplicate row counts as another
    occurrence regardless of its id. Returns, for each row, ``doc_id``, the remaining ``text``, the
    original ``n_words``, ``n_removed`` and the ``removed`` spans as zero-based word ranges.
    Retained words keep their trailing whitespace. Texts that are null, empty or shorter than a
    window are returned unchanged. Words are compared and preserved as bytes, even if they are not
    valid UTF-8. Other columns are ignored.

    ``counters_per_window`` sets the sketch width. It controls the prefilter's false positive rate,
    about 1% by default, and does not affect the result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    docs = docs.select(*key_columns(), "text", F.lit(False).alias("stands_in"))
    with staged(
        docs.groupBy(*DOCUMENT_KEY, F.octet_length("text").alias("bytes")).count()
    ) as counts:
        n_bytes, n_dups = counts.selectExpr(
            "ifnull(sum(bytes), 0)", "count_if(count > 1)"
        ).first()
        if not n_dups:
            return _deduplicate_in_blocks(docs, n_bytes, window, counters_per_window)
        duplicate_keys = materialize(counts.where("count > 1").select(*DOCUMENT_KEY))

    duplicates = lookup_join(
        docs, duplicate_keys, DOCUMENT_KEY, "left_semi", nulls_match=True
    )
    representatives = duplicates.distinct().withColumn("stands_in", F.lit(True))
    distinct = exclude_by_key(docs, duplicate_keys).unionByName(representatives)
    deduplicated = _deduplicate_in_blocks(
        distinct, n_bytes, window, counters_per_window
    )
    return deduplicated.unionByName(_deduplicate_full_copies(duplicates, window))


def _deduplicate_full_copies(duplicates: DataFrame, window: int) -> DataFrame:
    """Build the result rows for exact duplicates, in which every window is repeated."""
    n_words = F.size(matches("text", WORD_PATTERN)).cast("long").alias("n_words")
    return select_once(duplicates, "doc_id", "text", n_words).selectExpr(
        "doc_id",
        f"if(n_words < {window}, text, '') AS text",
        "n_words",
        f"if(n_words < {window}, 0, n_words) AS n_removed",
        f"if(n_words < {window}, array(), array(struct(0L AS first_word, n_words))) AS removed",
    )


def _deduplicate_in_blocks(
    docs: DataFrame, n_bytes: int, window: int, counters_per_window: float
) -> DataFrame:
    """Run the three passes over ``n_bytes`` of text. Representatives are counted, not returned."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(4 * parallelism, math.ceil(n_bytes / _TEXT_BYTES_PER_BLOCK))
    n_shards = max(parallelism, math.ceil(n_bytes / _TEXT_BYTES_PER_SHARD))
    passes = _DedupPasses(window, n_shards, counters_per_window)
    blocks = docs.selectExpr(
        "doc_id",
        "binary(text) AS text",
        "stands_in",
        f"pmod(xxhash64(doc_id, text), {n_blocks}) AS block",
    ).groupBy("block")

    sketches = blocks.applyInArrow(
        lambda block: _run(passes.sketch, block), _SKETCH_SCHEMA
    )
    shards = sketches.groupBy("shard")
    estimates = shards.applyInArrow(
        lambda shard: _run(passes.merge, shard), _SKETCH_SCHEMA
    )
    candidates = blocks.cogroup(estimates.groupBy("block")).applyInArrow(
        lambda block, repeated: _run(passes.digest, block, repeated), _CANDIDATE_SCHEMA
    )
    false_positives = (
        candidates.groupBy("high", "low")
        .agg(F.count("*").alias("occurrences"), F.min("place").alias("place"))
        .where("occurrences = 1")
        .groupBy(F.shiftright("place", 32).alias("block"))
        .agg(F.expr("collect_list(place & 4294967295) AS acquitted"))
    )
    filters = estimates.unionByName(false_positives, allowMissingColumns=True)
    deduplicated = blocks.cogroup(filters.groupBy("block")).applyInArrow(
        lambda block, block_filters: _run(passes.cut, block, block_filters),
        _RESULT_SCHEMA,
    )
    return deduplicated.where("NOT stands_in").drop("stands_in")


def _run(step: Callable[..., pa.Table], *tables: pa.Table) -> pa.Table:
    """Run ``step`` and release unused Arrow memory, since the worker is reused for other passes."""
    result = step(*tables)
    pa.default_memory_pool().release_unused()
    return result


class _DocumentBlock:
    """A block of documents with block-wide word offsets and each window's sketch location.

    Documents are sorted so that word offsets are deterministic across passes and retries.
    """

    def __init__(self, docs: pa.Table, window: int, n_shards: int):
        self.docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = docs["block"][0].as_py()
        self.texts = self.docs["text"].to_pylist()
        words = [
            np.fromiter(map(xxh3_64_intdigest, (text or b"").split()), np.uint64)
            for text in self.texts
        ]
        self.n_words = np.array([len(hashes) for hashes in words])
        words = np.concatenate(words)
        self.offsets = lengths_to_offsets(self.n_words)
        self.starts = concat_ranges(
            self.offsets[:-1], np.maximum(self.n_words - window + 1, 0)
        )
        self.locations = np.empty_like(self.starts)
        for i in range(0, len(self.starts), _WINDOWS_PER_HASH_BATCH):
            starts = self.starts[i : i + _WINDOWS_PER_HASH_BATCH]
            hashes = SpanHasher(words[starts[0] : starts[-1] + window])(
                starts - starts[0], window
            )
            self.locations[i : i + len(starts)] = hashes % np.uint64(n_shards << 32)

    def suspects(self, estimates: pa.Table) -> np.ndarray:
        """Return the start offsets of candidate windows, whose estimated count is above one."""
        addresses = estimates["addresses"].combine_chunks()
        shards = np.repeat(estimates["shard"].to_numpy(), addresses.value_lengths())
        repeated = shards << 32 | addresses.flatten().to_numpy().view(np.uint32)
        return self.starts[pc.is_in(self.locations, pa.array(repeated)).to_numpy(False)]

    def by_document(
        self, starts: np.ndarray
    ) -> Iterator[tuple[bytes | None, np.ndarray]]:
        """Yield each text with the ``starts`` that fall within it, relative to its first word."""
        starts_by_doc = np.split(starts, np.searchsorted(starts, self.offsets[1:-1]))
        for text, offset, doc_starts in zip(self.texts, self.offsets, starts_by_doc):
            yield text, doc_starts - offset


@dataclass(frozen=True)
class _DedupPasses:
    window: int
    n_shards: int
    counters_per_window: float

    def sketch(self, docs: pa.Table) -> pa.Table:
        """Build a block's sparse sketch per shard, capping counts at two to avoid hot-key skew."""
        block = _DocumentBlock(docs, self.window, self.n_shards)
        locations, counts = np.unique(block.locations, return_counts=True)
        locations = np.repeat(locations, np.minimum(counts, 2))
        shards, lengths = np.unique(locations >> 32, return_counts=True)
        addresses = build_list_array(lengths, locations.astype(np.int32))
        block_ids = np.full(len(shards), block.number)
        return pa.table({"block": block_ids, "shard": shards, "addresses": addresses})

    def merge(self, sketches: pa.Table) -> pa.Table:
        """Merge one shard of all sketches and keep the addresses with a minimum count above one."""
        lists = sketches["addresses"].combine_chunks()
        addresses = lists.flatten().to_numpy().view(np.uint32)
        width = math.ceil(self.counters_per_window * len(addresses)) + 1
        repeated = np.ones(len(addresses), bool)
        counters = np.empty(width, np.uint32)
        for multiplier in _ROW_MULTIPLIERS:
            buckets = addresses * multiplier // np.uint32(math.ceil(2**32 / width))
            counters.fill(0)
            np.add.at(counters, buckets, np.uint32(1))
            repeated &= counters[buckets] > 1
        lengths = np.add.reduceat(
            repeated, lengths_to_offsets(lists.value_lengths())[:-1], dtype=np.int32
        )
        candidates = build_list_array(lengths, addresses[repeated].view(np.int32))
        estimates = sketches.drop_columns("addresses").append_column(
            "addresses", candidates
        )
        return estimates.filter(lengths > 0)

    def digest(self, docs: pa.Table, estimates: pa.Table) -> pa.Table:
        """Return each candidate's digest and ``place``, its packed block id and start offset."""
        block = _DocumentBlock(docs, self.window, self.n_shards)
        candidates = block.suspects(estimates)
        digests = bytearray()
        for text, starts in block.by_document(candidates):
            if len(starts):
                normalized = b" ".join([b"", *text.split(), b""])
                spaces = np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" "))
                spans = zip(
                    spaces[starts].tolist(), spaces[starts + self.window].tolist()
                )
                digests += b"".join(
                    xxh3_128_digest(normalized[start:end]) for start, end in spans
                )
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        return pa.table(
            {"high": high, "low": low, "place": block.number << 32 | candidates}
        )

    def cut(self, docs: pa.Table, filters: pa.Table) -> pa.Table:
        block = _DocumentBlock(docs, self.window, self.n_shards)
        candidates = block.suspects(filters.filter(filters["shard"].is_valid()))
        false_positives = filters["acquitted"].combine_chunks().flatten().to_numpy()
        repeated = np.setdiff1d(candidates, false_positives, assume_unique=True)
        texts, spans = zip(
            *(self._cut_text(*doc) for doc in block.by_document(repeated))
        )
        return pa.table(
            {
                "doc_id": block.docs["doc_id"],
                "text": pa.array(texts, pa.binary()).view(pa.string()),
                "n_words": block.n_words,
                "n_removed": [
                    sum(length for _, length in removed) for removed in spans
                ],
                "removed": pa.array(spans, pa.list_(_SPAN_TYPE)),
                "stands_in": block.docs["stands_in"],
            }
        )

    def _cut_text(
        self, text: bytes | None, starts: np.ndarray
    ) -> tuple[bytes | None, list]:
        if not len(starts):
            return text, []
        has_gap = np.diff(starts) > self.window
        offsets = starts[np.append(True, has_gap)]
        lengths = starts[np.append(has_gap, True)] + self.window - offsets
        words = re.findall(rb"\S+\s*", text)
        mask = np.ones(len(words), bool)
        mask[concat_ranges(offsets, lengths)] = False
        return b"".join(compress(words, mask.tolist())), [
            *zip(offsets.tolist(), lengths.tolist())
        ]
