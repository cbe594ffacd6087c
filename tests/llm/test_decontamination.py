"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from stallbook.llm import decontamination
from stallbook.llm.decontamination import (
    OverlapConfig,
    decontaminate,
    find_overlaps,
    flag_contaminated,
)
from tests.llm.corpora import (
    documents,
    sorted_rows,
    random_text,
    table,
    with_conflicting_columns,
    words,
)


def make_benchmark_df(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def test_matching_tolerates_two_substitutions_at_any_position_but_not_three(spark):
    item = words(random.Random(1), 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("x" if i in positions else item[i] for i in range(13))
        for positions in substitutions
    ]

    docs_df = documents(spark, enumerate(texts))
    benchmark_df = make_benchmark_df(spark, [(1, " ".join(item))])
    result = sorted(flag_contaminated(docs_df, benchmark_df).collect())

    assert [row.contaminated for row in result] == [
        len(positions) == 2 for positions in substitutions
    ]


@pytest.mark.parametrize("seeds_per_scan", [10_000, 80])
def test_overlaps_match_brute_force_reference(spark, seeds_per_scan):
    rng = random.Random(2)
    items = [
        rng.choices("ab", k=length) for length in (3, 7, 9, 11, 12, 13, 14, 20, 30)
    ]
    texts = [rng.choices("ab", k=rng.randint(0, 40)) for _ in range(80)]
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            width = min(len(item), 13)
            matches = [
                (doc_start, item_start)
                for doc_start in range(len(text) - width + 1)
                for item_start in range(len(item) - width + 1)
                if sum(
                    text[doc_start + n] == item[item_start + n] for n in range(width)
                )
                >= min(width, 11)
            ]
            if matches and width >= 7:
                doc_starts, item_starts = zip(*matches)
                overlap_ratio = len(set(item_starts)) / (len(item) - width + 1)
                expected.append(
                    (
                        doc_id,
                        item_id,
                        overlap_ratio,
                        min(doc_starts),
                        max(doc_starts) + width - 1,
                    )
                )

    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    benchmark_df = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    result_df = find_overlaps(
        docs_df, benchmark_df, seeds_per_scan=seeds_per_scan
    ).drop("text_key")

    assert sorted_rows(result_df.collect()) == sorted_rows(expected)


def test_handles_edge_case_rows(spark):
    rng = random.Random(3)
    item = random_text(rng, 20)
    null_id_item = random_text(rng, 20)
    long_text = random_text(rng, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (3, f"{long_text} {item}"),
        (4, null_id_item),
        (4, null_id_item),
    ]
    rows.append((None, item.upper().replace(" ", ",\n")))
    docs_df = with_conflicting_columns(
        documents(spark, rows), "seed tokens item_id share text_key document"
    )
    items = [(1, item), (1, item), (2, item), (None, null_id_item), (3, None), (4, "")]
    benchmark_df = with_conflicting_columns(
        make_benchmark_df(spark, items), "doc_id seed length"
    )

    assert sorted_rows(
        flag_contaminated(docs_df, benchmark_df).collect()
    ) == sorted_rows(
        [
            *[(doc_id, False, [], 0.0) for doc_id in (1, 2, 3)],
            *[(doc_id, True, [1, 2], 1.0) for doc_id in (3, None)],
            *[(4, True, [], 1.0)] * 2,
        ]
    )
    clean_rows = (
        decontaminate(docs_df, benchmark_df).select("doc_id", "text", "seed").collect()
    )
    assert sorted_rows(clean_rows) == sorted_rows((*row, "extra") for row in rows[:3])


def test_duplicate_contexts_are_verified_once(spark, monkeypatch):
    original_verify = decontamination._verified_windows
    comparison_counts = []

    def verify_spy(aligned_df, config):
        comparison_counts.append(aligned_df.count())
        return original_verify(aligned_df, config)

    monkeypatch.setattr(decontamination, "_verified_windows", verify_spy)
    docs_df = documents(spark, [(doc_id, "ha " * 1000) for doc_id in range(100)])
    result_df = find_overlaps(
        docs_df, make_benchmark_df(spark, [(1, "ha " * 40)])
    ).drop("text_key")

    assert sorted(map(tuple, result_df.collect())) == [
        (n, 1, 1.0, 0, 999) for n in range(100)
    ]
    # Verifying every seed match separately would take over six million comparisons.
    assert sum(comparison_counts) < 1000


def test_empty_corpus_or_benchmark_has_no_contamination(spark):
    rows = [(1, random_text(random.Random(4), 20))]
    assert (
        flag_contaminated(
            documents(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    assert (
        decontaminate(documents(spark, rows), make_benchmark_df(spark, [])).count() == 1
    )


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss a window"):
        OverlapConfig(masks=("#####",))
