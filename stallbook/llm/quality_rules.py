"""Rule-based quality filtering using per-document failure bitmasks.

Texts are scanned once to compute each document's metrics and a bitmask of its failed rules. These
results are a tiny fraction of the corpus, and policies and ablations need no other input.
Where applicable, thresholds follow Rae et al., "Scaling Language Models" (2021).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.documents import WORD_PATTERN, let, matches, record
from stallbook.operators.projections import select_once

# Failure condition for each rule. A rule's position determines its bit, so add new rules at the end.
RULES = {
    "too_few_words": "n_words < 50",
    "mostly_repeated": "100 * n_repeat_words > 50 * n_words",
    "too_many_words": "n_words > 100000",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "few_letters": "100 * n_letter_words < 80 * n_words",
    "shouting": "100 * n_capital_runs > 50 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "ellipsis_lines": "100 * n_ellipsis_lines > 30 * n_lines",
    "unfinished_lines": "100 * n_finished_lines < 12 * n_lines",
}

_REPEAT_WINDOW = 3
_POSITION_BITS = (1 << 31) - 1


def rule_bits(*rules: str) -> int:
    """Return the bitmask for ``rules``."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """A document is kept if it fails no ``fatal`` rule and at most ``tolerated`` ``minor`` ones."""

    version: int
    fatal: int
    minor: int = 0
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        n_minor = F.bit_count(failures.bitwiseAND(self.minor))
        return (failures.bitwiseAND(self.fatal) == 0) & (n_minor <= self.tolerated)


BASE_RULES = rule_bits("too_few_words", "mostly_repeated")
_WORD_RULES = rule_bits("odd_word_length", "many_symbols", "few_letters", "shouting")
_LAYOUT_RULES = rule_bits(
    "too_many_words",
    "duplicate_lines",
    "bullet_lines",
    "ellipsis_lines",
    "unfinished_lines",
)

# Policy versions are immutable so that any selection can be reproduced from its rule results.
POLICIES = {
    1: QualityPolicy(1, fatal=BASE_RULES),
    2: QualityPolicy(2, fatal=BASE_RULES | _WORD_RULES | _LAYOUT_RULES),
    3: QualityPolicy(
        3, fatal=BASE_RULES | _WORD_RULES, minor=_LAYOUT_RULES, tolerated=1
    ),
}
CURRENT_POLICY = POLICIES[3]


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, text metrics and ``failures`` bitmask.

    Null or empty texts get zero for every metric and fail ``too_few_words``. Rows are evaluated
    independently, so duplicate rows and null ids are preserved. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    parsed = select_once(
        docs,
        "doc_id",
        text.alias("text"),
        matches(text, WORD_PATTERN).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )

    def count_matches(pattern: str) -> Column:
        return F.regexp_count("text", F.lit(pattern))

    def count_lines_ending_with(pattern: str) -> Column:
        suffixes = F.transform(
            "lines", lambda line: F.right(F.rtrim(line, F.lit(" \t\r")), F.lit(3))
        )
        return F.size(F.filter(suffixes, lambda suffix: suffix.rlike(f"({pattern})$")))

    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_letter_words": count_matches(r"\p{L}\S*"),
        "n_capital_runs": count_matches(r"\p{Lu}\p{Lu}+"),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_bullet_lines": F.size(
            F.filter("lines", lambda line: line.rlike(r"^\s*[-*•]\s"))
        ),
        "n_ellipsis_lines": count_lines_ending_with(r"\.\.\.|…"),
        "n_finished_lines": count_lines_ending_with("[.!?\"'”»。！？]"),
    }
    doc_metrics = select_once(
        parsed,
        "doc_id",
        *(value.cast("long").alias(name) for name, value in metrics.items()),
    )
    bitmask_sql = " | ".join(
        f"if({condition}, {rule_bits(rule)}L, 0L)" for rule, condition in RULES.items()
    )
    return doc_metrics.withColumn("failures", F.expr(bitmask_sql))


def apply_policy(
    rule_results: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the policy's ``kept`` flag and ``policy_version`` to ``rule_results``."""
    policy_columns = {
        "kept": policy.keeps(F.col("failures")),
        "policy_version": F.lit(policy.version),
    }
    return rule_results.withColumns(policy_columns)


def ablate_rules(rule_results: DataFrame, *policies: QualityPolicy) -> DataFrame:
    """Measure the effect of removing each rule from each of ``policies`` (default: all versions).

    Reports how many documents fail the rule, how many more documents and words would be kept
    without it, and bitmasks of the rules that ever and always fail together with it. The input is
    pre-aggregated by failure bitmask. Empty input produces no rows.
    """
    mask_counts = rule_results.groupBy("failures").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    failures = F.col("failures")
    ablations = [
        record(
            policy_version=F.lit(policy.version),
            rule=F.lit(rule),
            fails=failures.bitwiseAND(rule_bits(rule)) != 0,
            rescued=policy.keeps(failures.bitwiseAND(~rule_bits(rule)))
            & ~policy.keeps(failures),
        )
        for policy in policies or POLICIES.values()
        for rule in RULES
    ]
    return (
        mask_counts.select("*", F.inline(F.array(*ablations)))
        .groupBy("policy_version", "rule")
        .agg(
            F.expr("sum(if(fails, docs, 0)) AS failing_docs"),
            F.expr("sum(if(rescued, docs, 0)) AS rescued_docs"),
            F.expr("sum(if(rescued, words, 0)) AS rescued_words"),
            F.expr("bit_or(failures) FILTER (WHERE fails) AS ever_failing_with"),
            F.expr("bit_and(failures) FILTER (WHERE fails) AS always_failing_with"),
        )
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the ``words`` covered by an n-gram that occurs more than once in the text.

    Sorting makes equal n-grams adjacent. The first pass sorts integers that pack a hash and a
    position. The second sorts the few n-grams with matching hashes by text to rule out collisions.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_REPEAT_WINDOW)]

    def pack_ngram(start: Column) -> Column:
        return (
            F.xxhash64(*get_ngram(start)).bitwiseAND(~_POSITION_BITS).bitwiseOR(start)
        )

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(_POSITION_BITS).cast("int")
        return record(words=F.concat_ws(" ", *get_ngram(start)), start=start)

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(
            starts, lambda start, index: F.get(starts, index + 1) - start
        )
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(_REPEAT_WINDOW))
        )

    starts = F.sequence(F.lit(0), F.size(words) - _REPEAT_WINDOW)
    candidates = _keep_duplicates(
        F.transform(starts, pack_ngram),
        lambda packed: packed.bitwiseAND(~_POSITION_BITS),
    )
    duplicates = _keep_duplicates(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )
    n_covered = let(F.sort_array(duplicates["start"]), count_covered_words)
    return F.when(F.size(words) > _REPEAT_WINDOW, n_covered).otherwise(0)


def _keep_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the ``values`` with a non-unique ``key``, which must be a prefix of their sort key."""

    def filter_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, index: (key(value) == key(F.get(sorted_values, index - 1)))
            | (key(value) == key(F.get(sorted_values, index + 1))),
        )

    return let(F.sort_array(values), filter_adjacent_duplicates)
