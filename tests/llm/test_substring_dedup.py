import random
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark import TaskContext

from stallbook.llm.queries import substring_dedup
from stallbook.llm.substring_dedup import _DocumentBlock, remove_repeated_passages
from stallbook.statements import load_statement
from tests.llm.corpora import (
    documents,
    sorted_rows,
    random_text,
    with_conflicting_columns,
)


def test_substring_dedup_query_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(load_statement("substring_dedup")).fetchall()
    assert sorted_rows(substring_dedup(spark, small_dir).collect()) == sorted_rows(
        expected
    )


@pytest.mark.parametrize("counters_per_window", [4, 0.01])
def test_sketch_width_does_not_affect_result(spark, counters_per_window):
    rng, window_size = random.Random(1), 6
    texts = [
        rng.choices(["a", "A", "é", "b c"], k=rng.randint(0, 60)) for _ in range(60)
    ]
    windows = [
        [tuple(text[i : i + window_size]) for i in range(len(text) - 5)]
        for text in texts
    ]
    counts = Counter(passage for doc_windows in windows for passage in doc_windows)
    expected = []
    for doc_id, text in enumerate(texts):
        starts = [i for i, passage in enumerate(windows[doc_id]) if counts[passage] > 1]
        removed_positions = {
            start + offset for start in starts for offset in range(window_size)
        }
        retained_text = "".join(
            f"{word} " for i, word in enumerate(text) if i not in removed_positions
        )
        expected.append((doc_id, retained_text, len(text), len(removed_positions)))

    docs = documents(
        spark, enumerate("".join(f"{word} " for word in text) for text in texts)
    )
    result = (
        remove_repeated_passages(docs, window_size, counters_per_window)
        .drop("removed")
        .collect()
    )

    assert sorted_rows(result) == sorted_rows(expected)


def test_handles_edge_case_rows(spark):
    long_text = random_text(random.Random(2), 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " too short"),
        (4, " too short"),
        (5, "same row twice"),
        (5, "same row twice"),
        (None, "one\ntwo x y z three\n x\ty z"),
        (6, "la " * 100_000),
        (7, long_text),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "block shard n_words removed"
    )

    result = remove_repeated_passages(docs, window=3).collect()

    assert sorted_rows(
        (*row[:4], [*map(tuple, row.removed)]) for row in result
    ) == sorted_rows(
        [
            (1, None, 0, 0, []),
            (2, "", 0, 0, []),
            (3, " too short", 2, 0, []),
            (4, " too short", 2, 0, []),
            (5, "", 3, 3, [(0, 3)]),
            (5, "", 3, 3, [(0, 3)]),
            (None, "one\ntwo three\n ", 9, 6, [(2, 3), (6, 3)]),
            (6, "", 100_000, 100_000, [(0, 100_000)]),
            (7, long_text, 200_000, 0, []),
        ]
    )


def test_result_is_deterministic_under_task_retries_and_row_reordering(
    spark, small_dir, monkeypatch
):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    expected = remove_repeated_passages(docs, counters_per_window=0.5).collect()
    original_init = _DocumentBlock.__init__

    def fail_once_then_reorder(block, rows, *args):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")
        original_init(
            block, rows.take(np.random.default_rng().permutation(len(rows))), *args
        )

    monkeypatch.setattr(_DocumentBlock, "__init__", fail_once_then_reorder)
    result = remove_repeated_passages(docs, counters_per_window=0.5).collect()
    assert sorted_rows(result) == sorted_rows(expected)


def test_duplicate_rows_do_not_skew_blocks_and_still_match_other_rows(
    spark, monkeypatch
):
    original_init = _DocumentBlock.__init__

    def init_with_size_check(block, rows, *args):
        assert len(rows) <= 5
        original_init(block, rows, *args)

    monkeypatch.setattr(_DocumentBlock, "__init__", init_with_size_check)
    duplicated_rows = [(None, " a b c d"), (1, "a b"), (2, None)]
    docs = documents(spark, [*duplicated_rows * 500, (None, "x b c d y"), (1, "a b d")])

    result = remove_repeated_passages(docs, window=3).drop("removed").collect()

    assert Counter(map(tuple, result)) == {
        (None, "", 4, 4): 500,
        (1, "a b", 2, 0): 500,
        (2, None, 0, 0): 500,
        (None, "x y", 5, 3): 1,
        (1, "a b d", 3, 0): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_all_three_passes_reuse_one_document_shuffle(spark, small_dir):
    result = remove_repeated_passages(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    result.collect()
    final_plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
    )
    assert final_plan.count("FileScan parquet") == 1
