import random
from collections import Counter
from itertools import groupby

import pytest

from stallbook.llm.language import (
    identify_languages,
    filter_by_language,
    learn_profiles,
)
from stallbook.llm.queries import language_predictions
from tests.llm.corpora import (
    documents,
    sorted_rows,
    random_text,
    with_conflicting_columns,
)

# Alphabets for two synthetic languages.
ALPHABETS = {"one": "aabcdé", "two": "cdeefg𐐨"}


def reference_profile(texts, profile_size):
    counts = Counter()
    for is_letter, chars in groupby(" ".join(texts).lower(), str.isalpha):
        padded = f" {''.join(chars)} " if is_letter else ""
        counts.update(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[
        :profile_size
    ]


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)
    langs = [*ALPHABETS] * 20
    return [
        (n, random_text(rng, n + 1, ALPHABETS[lang]).title(), lang)
        for n, lang in enumerate(langs)
    ]


def test_profiles_and_distances_match_python_reference(spark, examples):
    profile_size = 50
    unusable_rows = [(50, None, "one"), (51, "123", "three"), (52, "zzz " * 500, None)]
    profiles = learn_profiles(documents(spark, examples + unusable_rows), profile_size)
    assert profiles == {
        lang: reference_profile(
            [text for _, text, label in examples if label == lang], profile_size
        )
        for lang in ALPHABETS
    }

    for row in identify_languages(
        documents(spark, examples), profiles, profile_size
    ).collect():
        doc_profile = list(enumerate(reference_profile([row.text], profile_size)))
        distance, lang = min(
            (
                sum(
                    (
                        abs(profile.index(ngram) - rank)
                        if ngram in profile
                        else profile_size
                    )
                    for rank, ngram in doc_profile
                ),
                lang,
            )
            for lang, profile in profiles.items()
        )
        assert (row.lang_pred, row.score) == (
            lang,
            pytest.approx(1 - distance / profile_size / len(doc_profile)),
        )


def test_handles_edge_case_rows(spark, examples):
    profiles = learn_profiles(
        with_conflicting_columns(documents(spark, examples), "gram count rank")
    )
    rng = random.Random(2)
    long_text = random_text(rng, 1000, ALPHABETS["one"]) + random_text(
        rng, 250_000, ALPHABETS["two"]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ²!"),
        (4, "привет"),
        *[(None, "abba")] * 2,
        (5, long_text),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "Score lang_pred document"
    )

    result = identify_languages(docs_df, profiles).collect()

    assert sorted_rows(
        (row.doc_id, row.lang_pred, row.score > 0) for row in result
    ) == sorted_rows(
        [
            *[(doc_id, "und", False) for doc_id in (1, 2, 3)],
            (4, "one", False),
            *[(None, "one", True)] * 2,
            (5, "two", True),
        ]
    )
    filtered_rows = filter_by_language(docs_df, profiles).collect()
    assert Counter(row.doc_id for row in filtered_rows) == {None: 2, 5: 1}
    assert [
        row.doc_id for row in filter_by_language(docs_df, profiles, ["two"]).collect()
    ] == [5]


def test_language_is_undetermined_without_training_data(spark):
    profiles = learn_profiles(documents(spark, []))
    assert identify_languages(documents(spark, []), profiles).collect() == []
    assert (
        identify_languages(documents(spark, [(1, "text")]), profiles).first().lang_pred
        == "und"
    )


def test_language_predictions_query_is_accurate_on_held_out_documents(
    spark, medium_dir
):
    docs_df = spark.read.parquet(f"{medium_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    predictions_df = language_predictions(spark, medium_dir)
    held_out = predictions_df.where("held_out").join(docs_df, "doc_id").collect()
    assert sum(row.lang_pred == row.lang for row in held_out) > 0.97 * len(held_out)
