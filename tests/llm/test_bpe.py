import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken

from stallbook.llm import bpe
from stallbook.llm.queries import bpe_round_trip, load_default_vocabulary
from tests.llm.corpora import (
    documents,
    sorted_rows,
    random_text,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


def make_tiktoken_encoder(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary):
    rng = random.Random(1)
    parts = [*"abeht '\n\t12.é漢🙂\x00\x1c\x85  ́", "'ll", "  ", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 80))) for _ in range(300)]
    max_piece_length = bpe.MAX_RECURSIVE_PIECE_LENGTH
    texts += [
        None,
        "",
        random_text(rng, 50_000, "aeths"),
        " " * 999 + "x",
        "a" * 100_000,
    ]
    texts += [
        "".join(rng.choices("aeht", k=size))
        for size in (max_piece_length, max_piece_length + 1, 20_000)
    ]
    rows = [*enumerate(texts), (None, "no id"), (0, texts[0])]
    docs_df = with_conflicting_columns(documents(spark, rows), "ids decoded")
    encode = make_tiktoken_encoder(vocabulary)

    assert sorted_rows(bpe.round_trip(docs_df, vocabulary).collect()) == sorted_rows(
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows
    )


def test_merges_leftmost_first_with_arbitrary_rank_order(spark):
    rng = random.Random(2)
    multibyte_tokens = {
        "".join(rng.choices("abc", k=rng.randint(2, 5))).encode(): None
        for _ in range(80)
    }
    tokens = [*multibyte_tokens, *(bytes([value]) for value in range(256))]
    vocabulary = bpe.Vocabulary({token: rank for rank, token in enumerate(tokens)})
    texts = [
        "".join(rng.choices("aabc", k=size)) for size in [*range(1, 40), 300, 900] * 5
    ]
    encode = make_tiktoken_encoder(vocabulary)

    result = bpe.encode(documents(spark, enumerate(texts)), vocabulary).collect()

    assert [row.ids for row in sorted(result)] == [encode(text) for text in texts]


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    ids = [vocabulary.ranks[token] for token in (b"\xc3", b" the")]
    rows = enumerate([ids, [], None, [ids[0], None], [ids[0], 10**6]])
    encoded_df = table(spark, rows, doc_id=pa.int64(), ids=pa.list_(pa.int32()))
    result = sorted(bpe.decode(encoded_df, vocabulary).collect())
    assert [row.decoded for row in result] == [b"\xc3 the", b"", b"", None, None]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert bpe.round_trip(documents(spark, []), vocabulary).collect() == []


def test_vocabulary_requires_all_256_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_round_trip_query_hashes_match_tiktoken(spark, small_dir, vocabulary):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encode = make_tiktoken_encoder(vocabulary)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    encoded = [(row, encode(row.text)) for row in docs]
    assert sorted_rows(bpe_round_trip(spark, small_dir).collect()) == sorted_rows(
        (row.doc_id, len(ids), hash_text(" ".join(map(str, ids))), hash_text(row.text))
        for row, ids in encoded
    )
