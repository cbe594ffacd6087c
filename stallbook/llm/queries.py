"""Predefined corpus jobs over a folder's ``documents``, ``labels`` and ``benchmark`` tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.llm import bpe, quality_rules, toxicity
from stallbook.llm.decontamination import flag_contaminated
from stallbook.llm.documents import WORD_PATTERN, matches, read_table
from stallbook.llm.language import identify_languages, learn_profiles
from stallbook.llm.licenses import scan_licenses
from stallbook.llm.line_dedup import dedup_lines
from stallbook.llm.simhash import near_duplicate_groups
from stallbook.llm.substring_dedup import remove_repeated_passages
from stallbook.scratch import materialize

RANK_FILE = "byte_bpe_50k.tiktoken"


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with duplicate lines removed, and the duplicate counts."""
    deduplicated = dedup_lines(_read_texts(spark, folder))
    return deduplicated.select("doc_id", "text", "n_lines", "n_exact", "n_near")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    return near_duplicate_groups(_read_texts(spark, folder)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in repeated passages and hash the remaining words."""
    kept_digest = F.sha2(F.array_join(matches("text", WORD_PATTERN), " "), 256)
    return remove_repeated_passages(_read_texts(spark, folder)).select(
        "doc_id", "n_words", "n_removed", kept_digest.alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a toxicity classifier with a fifth of the labels held out, and score every document.

    ``predicted`` uses a threshold of 0.5, and ``flagged`` uses the calibrated per-language threshold.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    is_held_out = _in_fold(0, of=5)
    train_labels = read_table(spark, folder, "labels").where(~is_held_out)
    classifier = toxicity.train_classifier(docs, train_labels)
    scored = materialize(toxicity.score_toxicity(docs, classifier).drop("text"))
    return toxicity.flag_toxic(
        scored, toxicity.calibrate_thresholds(scored, train_labels)
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "flagged",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main metrics, failure bitmask and verdict under the current policy."""
    return quality_rules.apply_policy(_materialize_rule_results(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (F.col("failures").bitwiseAND(quality_rules.BASE_RULES) != 0).alias(
            "base_failed"
        ),
        "kept",
        "failures",
        "policy_version",
    )


def quality_rule_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much more data each policy version would keep without each quality rule."""
    return quality_rules.ablate_rules(_materialize_rule_results(spark, folder))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, and which items it matches."""
    return flag_contaminated(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's detected licences and the identifiers of the matched sentences."""
    return scan_licenses(_read_texts(spark, folder)).drop("text")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _in_fold(1, of=3)
    return identify_languages(docs, learn_profiles(docs.where(~is_held_out))).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return bpe.round_trip(
        _read_texts(spark, folder), load_default_vocabulary(tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50k byte-level vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.from_rank_file(Path(folder, RANK_FILE))


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _materialize_rule_results(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(quality_rules.evaluate_rules(_read_texts(spark, folder)))


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
