"""Tests for the quality rules. All low-quality sample texts are synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa

from stallbook.llm.quality_rules import (
    POLICIES,
    ablate_rules,
    apply_policy,
    rule_bits,
    evaluate_rules,
)
from stallbook.llm.queries import quality_verdicts
from tests.llm.corpora import (
    documents,
    sorted_rows,
    random_text,
    uses_python_udf,
    table,
    with_conflicting_columns,
    words,
)

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_metrics(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    tokens = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    starts = [i for i, trigram in enumerate(trigrams) if counts[trigram] > 1]
    repeated_positions = {start + offset for start in starts for offset in range(3)}
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_verdicts_query_matches_reference_metrics(spark, small_dir):
    texts = dict(
        spark.read.parquet(f"{small_dir}/documents.parquet")["doc_id", "text"].collect()
    )
    quality_labels = dict(
        spark.read.parquet(f"{small_dir}/labels.parquet")["doc_id", "quality"].collect()
    )
    result = quality_verdicts(spark, small_dir).collect()
    assert len(result) == len(texts)
    for row in result:
        assert tuple(row[name] for name in METRIC_COLUMNS) == reference_metrics(
            texts[row.doc_id]
        )
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (
            not row.base_failed and bool(quality_labels.get(row.doc_id, row.kept))
        )


def test_edge_case_rows_match_reference_metrics(spark):
    rng = random.Random(1)
    parts = ["a", "b", "É", "🙂", " ", " ", " ", " ", "\n", "\r\n", "\x0b", "#", "|"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 150))) for _ in range(200)]
    texts += [
        None,
        "",
        "a a a",
        "a a a a",
        "la " * 100_000,
        "\n".join(words(rng, 100_000)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (0, texts[0])]
    docs = with_conflicting_columns(
        documents(spark, rows), "words lines n_words failures kept"
    )

    result = (
        apply_policy(evaluate_rules(docs)).select("doc_id", *METRIC_COLUMNS).collect()
    )

    assert sorted_rows(result) == sorted_rows(
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    )


def test_each_rule_sets_its_own_bit(spark):
    rng = random.Random(2)
    lines = [random_text(rng, 12) for _ in range(10)]
    clean_text = "\n".join(lines)
    cases = {
        (): clean_text,
        ("too_few_words",): random_text(rng, 49),
        ("mostly_repeated",): " ".join(lines * 2),
        ("too_many_words",): random_text(rng, 100_001),
        ("odd_word_length",): clean_text.replace(" ", "abcdefghi "),
        ("many_symbols",): clean_text.replace(" ", " #"),
        ("few_letters",): " ".join(map(str, range(100, 140))) + " " + clean_text,
        ("shouting",): clean_text.upper(),
        ("duplicate_lines",): clean_text + "\nMenu." * 7,
        ("bullet_lines",): "\n".join(f"- {line}" for line in lines),
        ("ellipsis_lines",): clean_text.replace(".", "... "),
        ("unfinished_lines",): clean_text.replace(".", ""),
    }
    rule_results = evaluate_rules(documents(spark, enumerate(cases.values()))).collect()
    assert [row.failures for row in sorted(rule_results)] == [
        rule_bits(*case) for case in cases
    ]


def test_policies_and_ablations_use_failure_bitmask_without_text(spark):
    short, bullets, ellipses = map(
        rule_bits, ["too_few_words", "bullet_lines", "ellipsis_lines"]
    )
    masks = [0, short, bullets, bullets | ellipses, bullets | ellipses, short | bullets]
    rule_results = table(
        spark, [(mask, 10) for mask in masks], failures=pa.int64(), n_words=pa.int64()
    )

    verdicts = {
        version: [row.kept for row in apply_policy(rule_results, policy).collect()]
        for version, policy in POLICIES.items()
    }
    ablation = {row[:2]: row[2:] for row in ablate_rules(rule_results).collect()}

    assert verdicts == {
        1: [1, 0, 1, 1, 1, 0],
        2: [1, 0, 0, 0, 0, 0],
        3: [1, 0, 1, 0, 0, 0],
    }
    assert ablation[3, "too_few_words"] == (2, 2, 20, short | bullets, short)
    assert ablation[3, "bullet_lines"] == (
        4,
        2,
        20,
        short | bullets | ellipses,
        bullets,
    )
    assert ablation[2, "ellipsis_lines"] == (
        2,
        0,
        0,
        bullets | ellipses,
        bullets | ellipses,
    )
    assert ablation[2, "shouting"] == (0, 0, 0, None, None)


def test_empty_input_returns_no_rows(spark):
    rule_results = evaluate_rules(documents(spark, []))
    assert (
        apply_policy(rule_results).collect()
        == ablate_rules(rule_results).collect()
        == []
    )


def test_evaluate_rules_uses_no_python_udf(spark, small_dir):
    assert not uses_python_udf(
        evaluate_rules(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
