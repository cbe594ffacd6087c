"""Byte-level BPE encoding and decoding, using DuckDB queries within each partition.

Text is pre-tokenized into pieces with the vocabulary's pattern. Each distinct piece is expanded to
one row per token position, and a recursive query merges its leftmost lowest-ranked pair until no
merge applies. Decoding is an ordered aggregation over the vocabulary. There is no shuffle, and each
task holds only one slice of texts and a bounded cache of encoded pieces.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.llm.arrays import build_list_array, lengths_to_offsets, slice_batches
from stallbook.llm.documents import valid_utf8_text

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The recursive query rewrites the whole piece on every merge, so its cost is quadratic in piece
# length. The rare pieces with more bytes than this use a heap-based version of the same algorithm.
MAX_RECURSIVE_PIECE_LENGTH = 256

_BYTES_PER_SLICE = 2 << 20
_IDS_PER_SLICE = 1 << 19
_CACHE_BYTES = 16 << 20
_NO_TOKEN = -1

# ``best`` packs a pair's rank, start and length into one integer, from most to least significant.
_MERGE_PAIRS_SQL = """
WITH RECURSIVE state AS (
    SELECT piece, start, start + 1 AS stop, id, next_id, false AS settled FROM single_bytes
    UNION ALL
    SELECT piece,
           if(stop = pair_stop, pair_start, start),
           stop,
           if(stop = pair_stop, pair_rank, id),
           if(stop = pair_start, pair_rank, next_id),
           pair_rank IS NULL
    FROM state
    LEFT JOIN (
        SELECT piece,
               (best >> 40)::INTEGER AS pair_rank,
               ((best >> 9) & 2147483647)::INTEGER AS pair_start,
               pair_start + (best & 511)::INTEGER AS pair_stop
        FROM (
            SELECT piece, min((rank::BIGINT << 40) + (start::BIGINT << 9) + length) AS best
            FROM state JOIN merges USING (id, next_id)
            GROUP BY piece
        )
    ) USING (piece)
    WHERE NOT settled AND start IS DISTINCT FROM pair_start
)
SELECT piece, id FROM state WHERE settled ORDER BY start
"""

_DECODE_SQL = """
SELECT sequence, list(token ORDER BY position) AS tokens
FROM positions LEFT JOIN tokens USING (id)
GROUP BY sequence
"""


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to ranks (also the token ids), and a pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if regex.compile(self.pattern).groups:
            raise ValueError("the split pattern must not have capturing groups")

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Read a local file with a base64 token and its rank on each line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def tokens(self) -> pa.Table:
        return pa.table(
            {"id": pa.array(self.ranks.values(), pa.int32()), "token": [*self.ranks]}
        )

    def merges(self) -> pa.Table:
        """Return every token pair whose concatenation is a token, with the merged token's rank."""
        ranks = self.ranks
        pairs = [
            (ranks[token[:split]], ranks[token[split:]], rank, len(token))
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        columns = np.array(pairs, np.int32).reshape(-1, 4).T
        return pa.table(list(columns), names=["id", "next_id", "rank", "length"])


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text``, returning ``doc_id`` and token ``ids`` for every row, duplicates included.

    Null or empty text yields no ids. Special tokens are treated as ordinary text, and invalid UTF-8
    is encoded as U+FFFD. Other columns are ignored.
    """
    return _map_with_codec(docs, "text", vocabulary, "ids array<int>", _encode_batch)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids``, returning ``doc_id`` and the ``decoded`` bytes for every row.

    Null or empty ``ids`` decode to empty bytes. A row with a null or unknown id decodes to null.
    """
    return _map_with_codec(encoded, "ids", vocabulary, "decoded binary", _decode_batch)


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one task; return ``doc_id``, ``ids``, ``decoded``."""
    return _map_with_codec(
        docs, "text", vocabulary, "ids array<int>, decoded binary", _round_trip_batch
    )


def _encode_batch(codec: _Codec, texts: pa.Array) -> dict[str, pa.Array]:
    return {"ids": codec.encode(texts)}


def _decode_batch(codec: _Codec, ids: pa.Array) -> dict[str, pa.Array]:
    return {"decoded": codec.decode(ids)}


def _round_trip_batch(codec: _Codec, texts: pa.Array) -> dict[str, pa.Array]:
    ids = codec.encode(texts)
    return {"ids": ids, "decoded": codec.decode(ids)}


def _map_with_codec(
    df: DataFrame,
    column: str,
    vocabulary: Vocabulary,
    result_schema: str,
    batch_fn: Callable[[_Codec, pa.Array], dict[str, pa.Array]],
) -> DataFrame:
    codec_args = vocabulary.tokens(), vocabulary.merges(), vocabulary.pattern
    is_text = column == "text"
    input_col, slice_size = (
        (valid_utf8_text(), _BYTES_PER_SLICE) if is_text else (column, _IDS_PER_SLICE)
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with closing(_Codec(*codec_args)) as codec:
            for batch in slice_batches(batches, column, slice_size):
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], **batch_fn(codec, batch[column])}
                )

    inputs = df.select(F.col("doc_id").cast("long").alias("doc_id"), input_col)
    return inputs.mapInArrow(process_partition, f"doc_id long, {result_schema}")


class _Codec:
    """Per-partition BPE codec with an in-memory DuckDB database and a cache of encoded pieces."""

    def __init__(self, tokens: pa.Table, merges: pa.Table, pattern: str):
        self._split = regex.compile(pattern).findall
        self._merges = merges
        self._ranks_of_pairs: dict[tuple[int, int], int] | None = None
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        for name, table in (("tokens", tokens), ("merges", merges)):
            self._database.from_arrow(table).create(name)
        # The cardinality of a recursive CTE cannot be estimated, so keep the join order as written.
        self._database.execute(
            "SET disabled_optimizers = 'join_order,build_side_probe_side'"
        )

        # A piece in the vocabulary encodes to that single token, so preload the cache with them.
        ids = tokens["id"].combine_chunks()
        self._known_pieces = tokens["token"].combine_chunks()
        self._known_ids = build_list_array(np.ones(len(ids), int), ids)
        single_bytes = pa.array([bytes([value]) for value in range(256)])
        self._byte_ids = ids.take(
            pc.index_in(single_bytes, self._known_pieces)
        ).to_numpy()

    def close(self) -> None:
        """Close the database and release memory, since other tasks reuse the worker process."""
        self._database.close()
        del self._known_pieces, self._known_ids
        pa.default_memory_pool().release_unused()

    def _query(self, sql: str, view_name: str, table: pa.Table) -> pa.Table:
        self._database.register(view_name, table)
        try:
            return self._database.sql(sql).to_arrow_table()
        finally:
            self._database.unregister(view_name)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pieces_per_text = [
            pa.array(self._split(text or ""), pa.binary()) for text in texts.to_pylist()
        ]
        # The dictionary lists the cached pieces first, in cache order, followed by the new ones.
        n_cached = len(self._known_pieces)
        dict_array = pa.concat_arrays(
            [self._known_pieces, *pieces_per_text]
        ).dictionary_encode()
        ids = pa.concat_arrays(
            [self._known_ids, self._encode_pieces(dict_array.dictionary[n_cached:])]
        )
        if dict_array.dictionary.nbytes + ids.nbytes <= _CACHE_BYTES:
            self._known_pieces, self._known_ids = dict_array.dictionary, ids
        ids_per_piece = ids.take(dict_array.indices[n_cached:])
        text_offsets = lengths_to_offsets([len(pieces) for pieces in pieces_per_text])
        return pa.ListArray.from_arrays(
            ids_per_piece.offsets.take(text_offsets), ids_per_piece.values
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        is_long = pc.binary_length(pieces).to_numpy() > MAX_RECURSIVE_PIECE_LENGTH
        short_ids = self._contract(pieces.filter(~is_long))
        long_ids = pa.array(
            map(self._contract_long, pieces.filter(is_long).to_pylist()), short_ids.type
        )
        return pa.concat_arrays([short_ids, long_ids]).take(
            np.argsort(np.argsort(is_long, stable=True))
        )

    def _contract(self, pieces: pa.Array) -> pa.ListArray:
        lengths = pc.binary_length(pieces).to_numpy()
        piece_bytes = pc.binary_join(build_list_array([len(pieces)], pieces), b"")[
            0
        ].as_py()
        ids = self._byte_ids[np.frombuffer(piece_bytes, np.uint8)]
        next_ids = np.roll(ids, -1)
        next_ids[lengths_to_offsets(lengths)[1:] - 1] = -1
        single_bytes = {
            "piece": np.repeat(np.arange(len(pieces), dtype=np.int32), lengths),
            "start": np.arange(len(ids), dtype=np.int32),
            "id": ids,
            "next_id": next_ids,
        }
        merged = self._query(_MERGE_PAIRS_SQL, "single_bytes", pa.table(single_bytes))
        counts = np.bincount(merged["piece"].to_numpy(), minlength=len(pieces))
        return build_list_array(counts, merged["id"].combine_chunks())

    def _contract_long(self, piece: bytes) -> list[int]:
        if self._ranks_of_pairs is None:
            left, right, rank, _ = (
                column.to_pylist() for column in self._merges.columns
            )
            self._ranks_of_pairs = dict(zip(zip(left, right), rank))
        # Doubly linked list of tokens by start offset; the last entry is a sentinel for both ends.
        size = len(piece)
        get_rank = self._ranks_of_pairs.get
        ids = array("i", self._byte_ids[np.frombuffer(piece, np.uint8)].tobytes())
        ids.append(_NO_TOKEN)
        prev_pos = array("i", range(-1, size))
        next_pos = array("i", range(1, size + 1))
        next_pos.append(-1)

        def rank_at(start: int) -> int | None:
            return get_rank((ids[start], ids[next_pos[start]]))

        # Pack each pair's rank and start into one integer, which uses far less memory than a tuple.
        heap = [
            rank * size + pos
            for pos in range(size)
            if (rank := rank_at(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, start = divmod(heapq.heappop(heap), size)
            if rank_at(start) != rank:
                continue
            right_pos = next_pos[start]
            ids[start], ids[right_pos] = rank, _NO_TOKEN
            next_pos[start], prev_pos[next_pos[right_pos]] = next_pos[right_pos], start
            for pair_start in (prev_pos[start], start):
                if (rank := rank_at(pair_start)) is not None:
                    heapq.heappush(heap, rank * size + pair_start)
        return [token for token in ids if token != _NO_TOKEN]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        counts = pc.list_value_length(ids).fill_null(0).to_numpy()
        sequence_ids = np.arange(len(ids), dtype=np.int32)
        positions = {
            "sequence": np.repeat(sequence_ids, counts),
            "position": np.arange(counts.sum(), dtype=np.int32),
            "id": ids.flatten(),
        }
        decoded = self._query(_DECODE_SQL, "positions", pa.table(positions))
        tokens = decoded["tokens"].take(pc.index_in(sequence_ids, decoded["sequence"]))
        return pc.if_else(
            counts == 0, b"", pc.binary_join(tokens.combine_chunks(), b"")
        )
