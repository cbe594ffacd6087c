import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stallbook.llm.arrays import concat_code_points
from stallbook.llm.edit_distance import banded_distances
from stallbook.llm.edit_join import edit_join
from stallbook.llm.line_dedup import dedup_lines
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    sorted_rows,
    levenshtein,
    random_text,
    table,
    with_conflicting_columns,
)

LETTERS = "abé🙂"
RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_exact", "n_near"]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5, 31])
def test_banded_distance_matches_levenshtein_up_to_threshold(max_edits):
    rng = random.Random(max_edits)
    left = ["".join(rng.choices(LETTERS, k=rng.randint(0, 80))) for _ in range(400)]
    right = [
        apply_random_edits(rng, text, rng.randint(0, 2 * max_edits + 3), LETTERS)
        for text in left
    ]
    expected = [min(levenshtein(*pair), max_edits + 1) for pair in zip(left, right)]
    strings = concat_code_points(pa.array(left + right))
    pairs = np.arange(800).reshape(2, -1)
    assert banded_distances(*strings, *pairs, max_edits).tolist() == expected


@pytest.mark.parametrize("letters", ["a", "ab", LETTERS])
def test_counts_edits_anywhere_in_million_character_line(letters):
    half = "".join(random.Random(1).choices(letters, k=500_000))
    variants = [half * 2, f"x{half}{half}", f"x{half}{half[:-1]}y", f"x{half}y{half}z"]
    strings = concat_code_points(pa.array(variants))
    assert banded_distances(*strings, np.zeros(4, int), np.arange(4), 2).tolist() == [
        0,
        1,
        2,
        3,
    ]


@pytest.mark.parametrize(("max_edits", "tile_size"), [(1, 2000), (2, 3), (3, 2000)])
def test_edit_join_returns_exactly_the_pairs_within_max_edits(
    spark, max_edits, tile_size
):
    rng = random.Random(1)
    originals = [
        "".join(rng.choices(LETTERS, k=length)) for length in (0, 2, 5, 9, 14, 30)
    ]
    strings = [
        apply_random_edits(rng, text, rng.randint(0, 4), LETTERS)
        for text in originals * 30
    ]
    distances = {
        pair: levenshtein(*pair) for pair in combinations(sorted(set(strings)), 2)
    }

    strings_df = table(spark, zip([None, *strings]), id=pa.string()).selectExpr(
        "id", "id AS rank"
    )
    result = edit_join(strings_df, max_edits, tile_size=tile_size).collect()

    assert sorted(map(tuple, result)) == [
        (*pair, distance)
        for pair, distance in distances.items()
        if distance <= max_edits
    ]


def test_large_near_duplicate_group_is_not_expanded_to_all_pairs(spark):
    lines = spark.range(10_000).selectExpr(
        "format_string('Viewed %04d times so far.', id)", "id"
    )
    result = edit_join(lines, 2, every_pair=False).toArrow()
    # Substitutions alone would produce 2.6 million matching pairs.
    assert sorted(result["later"].to_pylist()) == list(range(1, 10_000))


def test_dedup_lines_matches_brute_force_reference(spark):
    rng = random.Random(2)
    base_lines = [random_text(rng, count) for count in (1, 2, 3, 4, 5, 6)]
    texts = [
        "\n".join(
            apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 4), LETTERS)
            for _ in range(4)
        )
        for _ in range(40)
    ]
    seen_lines, expected = [], []
    for doc_id, text in enumerate(texts):
        retained_lines, n_exact, n_near = [], 0, 0
        for line in text.split("\n"):
            candidates = [
                seen for seen in seen_lines if min(len(line), len(seen)) >= 20
            ]
            if line in seen_lines:
                n_exact += 1
            elif any(levenshtein(line, candidate) <= 2 for candidate in candidates):
                n_near += 1
            else:
                retained_lines.append(line)
            seen_lines.append(line)
        expected.append((doc_id, "\n".join(retained_lines), 4, n_exact, n_near))

    result = (
        dedup_lines(documents(spark, enumerate(texts))).select(RESULT_COLUMNS).collect()
    )

    assert sorted_rows(result) == sorted_rows(expected)
    assert sum(row.n_near for row in result) > 20


def test_handles_edge_case_rows(spark):
    long_line = random_text(random.Random(3), 3000)
    many_lines = "\n".join(str(number) for number in range(20_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "twice\n\n \n\ntwice"),
        (3, "twice\n\n \n\ntwice"),
        (None, "twice\nnameless"),
        (4, long_line),
        (4, "twice"),
        (5, f"X{long_line}\n{many_lines}"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "removed text_key document results N_EXACT a.b"
    )

    result = dedup_lines(docs)

    assert sorted_rows(
        result.select(*RESULT_COLUMNS, "removed", "results", "`a.b`").collect()
    ) == sorted_rows(
        (*row, "extra", "extra", "extra")
        for row in [
            (1, None, 0, 0, 0),
            (2, "", 1, 0, 0),
            (3, "twice\n\n \n", 5, 1, 0),
            (3, "twice\n\n \n", 5, 1, 0),
            (None, "nameless", 2, 1, 0),
            (4, long_line, 1, 0, 0),
            (4, "", 1, 1, 0),
            (5, many_lines, 20_001, 0, 1),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
