"""Toxicity scoring with a convolutional classifier and per-language decision thresholds."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.llm.documents import valid_utf8_text, record, with_results
from stallbook.llm.text_cnn import TextCnnConfig, TextCnn
from stallbook.operators.joins import lookup_join, union_all
from stallbook.scratch import materialize

DEFAULT_THRESHOLD = 0.5

_THRESHOLD_STEPS = 200


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 3000,
    max_bytes: int = 16 << 20,
    design: TextCnnConfig = TextCnnConfig(),
) -> TextCnn:
    """Train the model on a bounded sample of the ``docs`` that have ``labels`` (doc_id, toxic).

    Up to ``max_documents`` untruncated texts per class are sampled by id hash, then taken shortest
    first up to ``max_bytes`` per class. Null texts are treated as empty. Null ids and null labels
    are ignored, and an id with conflicting labels is treated as toxic.
    """
    labelled = _deduplicate_labels(labels).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled = union_all(
        labelled.where(class_filter).orderBy(F.xxhash64("doc_id")).limit(max_documents)
        for class_filter in ("toxic", "NOT toxic")
    )
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled), "doc_id")
        .fillna({"text": ""})
    )
    shortest_first = Window.partitionBy("toxic").orderBy(F.octet_length("text"), "text")
    train_rows = sorted(
        texts.select("text", "toxic")
        .distinct()
        .withColumn("bytes", F.sum(F.octet_length("text")).over(shortest_first))
        .where(F.col("bytes") <= max_bytes)
        .collect()
    )
    return TextCnn(design).fit(
        [row.text for row in train_rows], [row.toxic for row in train_rows]
    )


def score_toxicity(docs: DataFrame, classifier: TextCnn) -> DataFrame:
    """Add a ``score`` column from 0 to 1 to ``docs``, replacing any existing one.

    The score depends only on the row's full text. Null texts are scored as empty, and invalid
    UTF-8 bytes act as word separators.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [classifier.score(text.as_py() or "") for text in texts], pa.float64()
        )

    return with_results(
        docs, record(score=F.arrow_udf(score_batch, "double")(valid_utf8_text()))
    )


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, min_toxic: int = 20
) -> DataFrame:
    """Return the ``threshold`` with the best F1 per ``lang``, over all labelled rows of ``scored``.

    Ties go to the threshold closest to 0.5. Languages with fewer than ``min_toxic`` toxic rows are
    omitted. Scores are binned in steps of 0.005 to avoid shuffling all of a language's rows to a
    single task.
    """
    score_bin = F.least(
        F.floor(F.col("score") * _THRESHOLD_STEPS), F.lit(_THRESHOLD_STEPS - 1)
    )
    histogram = (
        scored.select("doc_id", "lang", score_bin.alias("step"))
        .join(_deduplicate_labels(labels), "doc_id")
        .groupBy("lang", "step")
        .agg(F.count("*").alias("rows"), F.count_if("toxic").alias("toxic"))
    )
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(F.desc("step"))
    # Every cutoff from just above the next lower non-empty bin up to this bin flags the same rows.
    min_cutoff = F.lead("step", default=-1).over(desc_window) + 1
    cutoff = F.least(
        "step", F.greatest(min_cutoff, F.lit(DEFAULT_THRESHOLD * _THRESHOLD_STEPS))
    )
    candidates = histogram.select(
        "lang",
        (cutoff / _THRESHOLD_STEPS).alias("threshold"),
        F.sum("toxic").over(desc_window).alias("caught"),
        F.sum("rows").over(desc_window).alias("flagged"),
        F.sum("toxic").over(lang_window).alias("toxic"),
    )
    f1 = F.expr("2 * caught / (flagged + toxic)")
    sort_key = F.struct(f1, -F.abs(F.col("threshold") - DEFAULT_THRESHOLD), "threshold")
    return materialize(
        candidates.where(F.col("toxic") >= min_toxic)
        .groupBy("lang")
        .agg(F.max_by("threshold", sort_key).alias("threshold"))
    )


def flag_toxic(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score``, ``threshold`` and ``flagged`` for each row.

    The threshold defaults to 0.5 if the language is null or has no calibrated threshold.
    """
    return (
        lookup_join(
            scored.select("doc_id", "lang", "score"), thresholds, ["lang"], "left"
        )
        .fillna({"threshold": DEFAULT_THRESHOLD})
        .withColumn("flagged", F.col("score") >= F.col("threshold"))
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    return valid_labels.groupBy("doc_id").agg(F.bool_or("toxic").alias("toxic"))
