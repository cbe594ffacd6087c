import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stallbook import scratch
from stallbook.llm import bpe
from stallbook.llm.queries import load_default_vocabulary
from tests.llm.corpora import sorted_rows, random_text, table, with_conflicting_columns

COLUMN_TYPES = dict(
    zip(corpus_pipeline.COLUMNS, [pa.int64(), *[pa.string()] * 3, pa.int64()])
)


@pytest.fixture
def item():
    """Return a synthetic benchmark passage."""
    return random_text(random.Random(1), 30)


@pytest.fixture
def folder(tmp_path, item):
    pq.write_table(
        pa.table({"item_id": [1], "text": [item]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_only_expected_content(spark, folder, item):
    rng = random.Random(2)
    footer, long_text, first, second, third = (
        random_text(rng, size) for size in (8, 20_000, 60, 60, 60)
    )
    texts = {
        1: f"{first}\n{footer}",
        2: None,
        3: "",
        4: "12 345",
        5: f"{first}\n{footer}",
        6: f"{second}\n{footer}!",
        7: long_text,
        8: f"{long_text} a longer ending",
        9: f"{random_text(rng, 50)} {item}",
    }
    rows = [
        (doc_id, text, "xx", "web", len(text or "")) for doc_id, text in texts.items()
    ]
    docs = table(
        spark, [*rows, rows[0], (None, third, None, None, None)], **COLUMN_TYPES
    )

    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        previous_docs = docs
        stage_input = with_conflicting_columns(docs, "score n_exact fingerprint ids")
        docs = scratch.materialize(stage(spark, stage_input, folder))
        doc_ids_by_stage[name] = sorted(
            row.doc_id or 0 for row in docs.select("doc_id").collect()
        )
        assert previous_docs.schema == table(spark, [], **COLUMN_TYPES).schema

    assert doc_ids_by_stage == {
        "language_id": [0, 1, 1, 5, 6, 7, 8, 9],
        "line_dedup": [0, 1, 1, 6, 7, 8, 9],
        "simhash_near_dedup": [0, 1, 6, 7, 9],
        "benchmark_decontamination": [0, 1, 6, 7],
        "byte_bpe": [0, 1, 6, 7],
    }
    modified_rows = [
        (6, second, "xx", "web", len(second)),
        (None, third, "xx", None, None),
    ]
    expected = [rows[0], rows[6], *modified_rows]
    assert sorted_rows(previous_docs.collect()) == sorted_rows(expected)
    decoded = bpe.decode(docs, load_default_vocabulary()).collect()
    assert sorted_rows(decoded) == sorted_rows(
        (doc_id, text.encode()) for doc_id, text, *_ in expected
    )


def test_run_retains_most_documents_and_cleans_up_intermediate_files(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _spark: str(tmp_path))
    result = corpus_pipeline.run(spark, small_dir)
    input_count = spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert (
        0.8 * input_count
        < result.where("n_tokens > 0").count()
        == result.count()
        < input_count
    )
    assert not any(
        "source" in pq.read_schema(file).names for file in tmp_path.rglob("*.parquet")
    )


def test_empty_input_returns_no_rows(spark, folder):
    pq.write_table(pa.schema(COLUMN_TYPES).empty_table(), f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
