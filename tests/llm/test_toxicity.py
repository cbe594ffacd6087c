import random

import pyarrow as pa
import pytest

from stallbook.llm.queries import toxicity_scores
from stallbook.llm.text_cnn import TextCnnConfig, TextCnn
from stallbook.llm.toxicity import (
    calibrate_thresholds,
    flag_toxic,
    score_toxicity,
    train_classifier,
)
from tests.llm.corpora import documents, table, with_conflicting_columns, words

SMALL_CONFIG = TextCnnConfig(buckets=1 << 14, steps=3000)
VOCABULARY = words(random.Random(0), 200)

# Nonsense words used as placeholders for insults.
INSULTS = ["grumbo", "zorkish", "blat"]


def make_sentence(rng, *phrases):
    parts = rng.choices(VOCABULARY, k=rng.randint(5, 40))
    for phrase in phrases:
        parts.insert(rng.randrange(len(parts)), phrase)
    return " ".join(parts)


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def test_wider_convolution_filters_learn_word_order():
    rng = random.Random(1)
    labels = [i % 2 for i in range(800)]
    texts = [
        make_sentence(rng, "utter fool" if label else "fool utter") for label in labels
    ]

    model = TextCnn(TextCnnConfig(buckets=1 << 14, steps=20_000)).fit(
        texts[:600], labels[:600]
    )

    assert (
        sum((model.score(texts[n]) >= 0.5) == labels[n] for n in range(600, 800)) >= 190
    )


def test_training_on_long_texts_bounds_words_per_step_but_learns_from_full_text(
    monkeypatch,
):
    rng = random.Random(3)
    suffixes = ["", " grumbo blat"] * 6
    texts = [
        " ".join(rng.choices(VOCABULARY, k=60_000)) + suffix for suffix in suffixes
    ]
    original_embedded = TextCnn._embedded
    word_counts = []

    def embed_and_count_words(model, rows, own):
        word_counts.append(rows[0].size)
        return original_embedded(model, rows, own)

    monkeypatch.setattr(TextCnn, "_embedded", embed_and_count_words)
    model = TextCnn(TextCnnConfig(buckets=1 << 14, steps=1000)).fit(
        texts, [*map(bool, suffixes)]
    )

    assert sum(word_counts) < 1000 * 10_000
    assert (
        model.score(make_sentence(rng))
        < 0.5
        < model.score(make_sentence(rng) + " grumbo blat")
    )


def test_scores_full_text_of_unseen_and_edge_case_documents(spark):
    rng = random.Random(2)
    texts = [
        make_sentence(rng, *rng.sample(INSULTS, doc_id % 2 * 2))
        for doc_id in range(400)
    ]
    edge_case_texts = [
        None,
        "",
        " ".join(rng.choices(VOCABULARY, k=50_000)) + " GRUMBO! Blat.",
    ]
    rows = [*enumerate(texts + edge_case_texts), (None, texts[1]), (3, texts[3])]
    docs = with_conflicting_columns(documents(spark, rows), "score toxic bytes")
    labels = [(doc_id, doc_id % 2) for doc_id in range(300)]
    labels += [(None, 1), (1, 0), (2, None), (3, 1), (400, 0), (9999, 1)]

    classifier = train_classifier(
        docs, make_labels_df(spark, labels), design=SMALL_CONFIG
    )
    result = score_toxicity(docs, classifier).select("doc_id", "score").collect()

    scores = dict(result)
    assert len(result) == len(rows)
    assert all((scores[doc_id] >= 0.5) == doc_id % 2 for doc_id in range(300, 400))
    assert 0 <= scores[400] == scores[401] < 0.5 < scores[402] <= 1
    assert scores[None] == scores[1]


def test_training_sample_respects_document_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(TextCnn, "fit", lambda _, texts, labels: list(labels))
    docs = documents(spark, [(n, f"{n:010}" if n % 2 else str(n)) for n in range(100)])
    labels = make_labels_df(spark, [(n, n % 2) for n in range(100)])
    sampled_labels = train_classifier(docs, labels, max_documents=8, max_bytes=35)
    assert (sampled_labels.count(False), sampled_labels.count(True)) == (8, 3)


def test_calibrates_threshold_per_language(spark):
    examples = [
        *[("low", 0.1, 0), ("low", 0.3, 1), ("high", 0.7, 0), ("high", 0.9, 1)] * 2,
        *[("wide", 0.0, 0), ("wide", 1.0, 1), (None, 0.3, 1)] * 2,
        ("rare", 0.3, 1),
    ]
    rows = [(doc_id, lang, score) for doc_id, (lang, score, _) in enumerate(examples)]
    scored = table(spark, rows, doc_id=pa.int64(), lang=pa.string(), score=pa.float64())
    scored = with_conflicting_columns(scored, "threshold flagged step toxic")
    labels = make_labels_df(
        spark, [(doc_id, example[2]) for doc_id, example in enumerate(examples)]
    )

    result = flag_toxic(
        scored, calibrate_thresholds(scored, labels, min_toxic=2)
    ).collect()

    thresholds = {row.lang: row.threshold for row in result}
    assert thresholds == {
        "low": 0.3,
        "high": 0.705,
        "wide": 0.5,
        None: 0.5,
        "rare": 0.5,
    }
    assert {row[1:3] for row in result if row.flagged} == {
        ("low", 0.3),
        ("high", 0.9),
        ("wide", 1),
    }


@pytest.mark.parametrize("rows", [[], [(1, "some text")]])
def test_flags_nothing_without_labels(spark, rows):
    docs = documents(spark, rows)
    labels = make_labels_df(spark, [])
    scored = score_toxicity(docs, train_classifier(docs, labels, design=SMALL_CONFIG))
    result = flag_toxic(scored, calibrate_thresholds(scored, labels)).collect()
    assert [row.flagged for row in result] == [False] * len(rows)


def test_toxicity_scores_query_has_high_held_out_auc_and_accuracy(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    held_out = (
        toxicity_scores(spark, medium_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    toxic_scores, clean_scores = (
        [row.score for row in held_out if row.toxic == label] for label in (1, 0)
    )
    assert sum(
        toxic > clean for toxic in toxic_scores for clean in clean_scores
    ) > 0.9 * len(toxic_scores) * len(clean_scores)
    assert sum(row.predicted == row.toxic for row in held_out) > 0.9 * len(held_out)
