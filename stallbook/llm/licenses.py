"""Licence detection by sentence matching.

Each text is split into sentences. Licence-related sentences are normalized and mapped to known
sentence identifiers, and ordered rules are matched against the identifier sequence (German et al.,
"A Sentence-Matching Method for Automatic License Identification of Source Code Files", 2010).
All processing is per row, so the scan requires no shuffle.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm import license_rules as known
from stallbook.llm.documents import let, record, with_results

# Don't split on a single line break, since licence headers are wrapped, or after 'v.' or 'ver.'.
_SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)(?<!\bver\.)\s|\n[^\p{L}\p{N}\n]*\n"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Add the detected ``licenses`` and their most restrictive ``license_category`` to ``docs``.

    ``license_sentences`` lists the matched sentence identifiers in text order. Unrecognized licence
    terms are reported as 'LicenseRef-Unknown'. Null or empty texts get no licences and the category
    'none'. Rows are scanned independently. Output columns overwrite existing columns of the same
    name.
    """
    return with_results(
        docs, let(let(F.lower("text"), _sentence_ids), _apply_license_rules)
    )


def _has_license_keyword(text: Column) -> Column:
    return reduce(operator.or_, map(text.contains, known.KEYWORDS))


def _sentence_ids(text: Column) -> Column:
    sentences = F.filter(F.split(text, _SENTENCE_END_PATTERN), _has_license_keyword)
    identifiers = F.flatten(
        F.transform(
            F.transform(sentences, _normalize_sentence), _match_sentence_patterns
        )
    )
    return F.when(_has_license_keyword(text), identifiers).otherwise(F.array())


def _normalize_sentence(sentence: Column) -> Column:
    sentence = F.trim(F.regexp_replace(sentence, r"[^\p{L}\p{N}©]+", " "))
    for pattern, replacement in known.NORMALIZATION_RULES:
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return sentence


def _match_sentence_patterns(sentence: Column) -> Column:
    """Return the identifiers of the patterns matching ``sentence``, ordered by position.

    Several patterns can match, for example when full stops are missing.
    """
    positions = [
        record(
            at=F.regexp_instr(sentence, F.lit(pattern)), identifier=F.lit(identifier)
        )
        for identifier, pattern in known.SENTENCE_PATTERNS.items()
    ]
    matched_ids = F.sort_array(
        F.filter(F.array(*positions), lambda position: position["at"] > 0)
    )["identifier"]

    def fall_back_to_unknown(identifiers: Column) -> Column:
        is_unknown = (F.size(identifiers) == 0) & sentence.rlike(
            known.UNKNOWN_LICENSE_PATTERN
        )
        return F.when(is_unknown, F.lit([known.UNKNOWN])).otherwise(identifiers)

    return let(matched_ids, fall_back_to_unknown)


def _apply_license_rules(identifiers: Column) -> Column:
    rules = [
        record(
            license=F.lit(rule.license),
            severity=F.lit(known.CATEGORIES.index(rule.category)),
            sentences=F.lit(
                "".join(f"<{identifier}>" for identifier in rule.sentences.split())
            ),
        )
        for rule in known.RULES
    ]

    def apply_rule(state: Column, rule: Column) -> Column:
        with_preamble = F.concat(F.lit(f"<{known.PREAMBLE}>"), rule["sentences"])
        remaining = F.replace(state["rest"], with_preamble, F.lit("|"))
        updated_state = record(
            rest=F.replace(remaining, rule["sentences"], F.lit("|")),
            licenses=F.array_union(state["licenses"], F.array(rule["license"])),
            severity=F.greatest(state["severity"], rule["severity"]),
        )
        return F.when(
            state["rest"].contains(rule["sentences"]), updated_state
        ).otherwise(state)

    def build_result(state: Column) -> Column:
        return record(
            licenses=F.sort_array(state["licenses"]),
            license_category=F.lit(list(known.CATEGORIES))[state["severity"]],
            license_sentences=identifiers,
        )

    initial_state = record(
        rest=F.concat(F.lit("<"), F.array_join(identifiers, "><"), F.lit(">")),
        licenses=F.array().cast("array<string>"),
        severity=F.lit(0),
    )
    return F.aggregate(F.array(*rules), initial_state, apply_rule, build_result)
