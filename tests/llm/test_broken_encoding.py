"""Parquet does not validate UTF-8 in strings, so a malformed text must not fail a job."""

import pyarrow as pa
import pytest

from stallbook.llm import bpe
from stallbook.llm.language import identify_languages, learn_profiles
from stallbook.llm.line_dedup import dedup_lines
from stallbook.llm.queries import load_default_vocabulary
from stallbook.llm.substring_dedup import remove_repeated_passages
from stallbook.llm.text_cnn import TextCnnConfig, TextCnn
from stallbook.llm.toxicity import score_toxicity
from tests.llm.corpora import documents, table

# Synthetic text with deliberately invalid UTF-8 bytes.
INVALID_UTF8 = b"a line with stray \xff bytes in the mid\xfedle"
REPAIRED_TEXT = INVALID_UTF8.decode(errors="replace")


@pytest.fixture
def docs(spark):
    binary_df = table(spark, [(1, INVALID_UTF8)], doc_id=pa.int64(), text=pa.binary())
    return binary_df.selectExpr("doc_id", "string(text) AS text", "'xx' AS lang")


def test_language_identification_treats_invalid_bytes_as_non_letters(spark, docs):
    profiles = learn_profiles(docs)
    assert profiles == learn_profiles(documents(spark, [(1, REPAIRED_TEXT, "xx")]))
    assert identify_languages(docs, profiles).select("lang_pred", "score").first() == (
        "xx",
        1,
    )


def test_toxicity_scoring_treats_invalid_bytes_as_word_separators(docs):
    model = TextCnn(TextCnnConfig(buckets=1 << 10, steps=50)).fit(
        ["middle", "mid dle"], [False, True]
    )
    assert score_toxicity(docs, model).first().score == pytest.approx(
        model.score(REPAIRED_TEXT)
    )


def test_bpe_encodes_invalid_bytes_as_replacement_character(docs):
    assert (
        bpe.round_trip(docs, load_default_vocabulary()).first().decoded
        == REPAIRED_TEXT.encode()
    )


def test_deduplication_preserves_invalid_bytes_in_unique_text(docs):
    for deduplicate in (remove_repeated_passages, dedup_lines):
        assert deduplicate(docs).selectExpr("binary(text)").collect() == [
            (INVALID_UTF8,)
        ]
