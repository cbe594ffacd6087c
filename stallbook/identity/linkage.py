"""Probabilistic record linkage between unmatched feed customers and the customer dimension.

Implements the Fellegi-Sunter (1969) model, fitted without labels by expectation maximization.
Fitting requires the number of record pairs per agreement pattern, which is derived from block
sizes: the number of pairs that agree on at least a given set of fields is the sum, over the values
of those fields, of feed records times dimension members. The model therefore covers every pair and
finds each record's best match without materializing pairs or pruning candidates.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.keys import (
    folded,
    nullify_placeholder_birthday,
    concat_matching_names,
    row_hash,
)
from stallbook.operators.joins import lookup_join
from stallbook.operators.ranking import max_row_per_key
from stallbook.schemas import CUSTOMER
from stallbook.scratch import materialize

# An agreement pattern is a bitmask in which bit i is set if a pair agrees on FIELDS[i].
FIELDS = ("given_name", "family_name", "email", "address", "birthday")
_PATTERNS = np.arange(2 ** len(FIELDS))
_AGREEMENT_MATRIX = (_PATTERNS[:, None] >> np.arange(len(FIELDS))) & 1
_RECORD_COLUMNS = (*CUSTOMER.business_key, *CUSTOMER.attributes)

# Latin, Greek and Cyrillic letters that decompose into a base letter and diacritics.
_ACCENTED_LETTERS = "".join(
    letter
    for letter in map(chr, [*range(0xC0, 0x500), *range(0x1E00, 0x2000)])
    if letter.isalpha() and not unicodedata.is_normalized("NFD", letter)
)


@dataclass(frozen=True)
class LinkageModel:
    """The match prior and per-field agreement probabilities for matches (m) and non-matches (u)."""

    match_share: float
    agreement_if_match: np.ndarray
    agreement_by_chance: np.ndarray

    @classmethod
    def fit(
        cls, pair_counts: np.ndarray, record_count: int, iterations: int = 200
    ) -> LinkageModel:
        """Fit the model to the per-pattern ``pair_counts`` formed by ``record_count`` records."""
        total_pairs = pair_counts.sum() + 2
        # Nearly all pairs are non-matches, so overall agreement rates estimate the u probabilities.
        u_probs = (pair_counts @ _AGREEMENT_MATRIX + 1) / total_pairs
        model = cls(
            (record_count + 1) / (2 * total_pairs + record_count),
            np.maximum(0.9, u_probs),
            u_probs,
        )
        for _ in range(iterations):
            matches = pair_counts * model.probabilities()
            m_probs = (matches @ _AGREEMENT_MATRIX + 1) / (matches.sum() + 2)
            model = cls(
                (matches.sum() + 1) / total_pairs, np.maximum(m_probs, u_probs), u_probs
            )
        return model

    def log_odds(self) -> np.ndarray:
        """Return the log odds of a match for each pattern. Field agreement never lowers them."""

        def log_likelihood(rates: np.ndarray) -> np.ndarray:
            return _AGREEMENT_MATRIX @ np.log(rates) + (
                1 - _AGREEMENT_MATRIX
            ) @ np.log1p(-rates)

        prior_log_odds = np.log(self.match_share) - np.log1p(-self.match_share)
        match_log_score = prior_log_odds + log_likelihood(self.agreement_if_match)
        return match_log_score - log_likelihood(self.agreement_by_chance)

    def probabilities(self) -> np.ndarray:
        """Return the match probability for each pattern."""
        return 1 / (1 + np.exp(-self.log_odds()))


def _normalize_text(column: str) -> Column:
    """Strip accents and collapse whitespace, regardless of Unicode normalization form."""
    collapsed = F.regexp_replace(F.coalesce(column, F.lit("")), r"\s+", " ")
    base_letters = "".join(
        unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED_LETTERS
    )
    return F.translate(
        F.regexp_replace(collapsed, r"[\u0300-\u036f]", ""),
        _ACCENTED_LETTERS,
        base_letters,
    )


def _pattern_has_field(index: int) -> Column:
    return F.bit_get("pattern", F.lit(index)) == 1


def _build_signatures(records: DataFrame, *id_cols: str) -> DataFrame:
    """Return one row per record and non-empty ``pattern`` of non-null fields, with their hash."""
    normalized = records.select(
        *id_cols,
        *(
            _normalize_text(f"customer_{field}").alias(field)
            for field in ("name", "email", "address")
        ),
        nullify_placeholder_birthday("customer_birthday").alias("birthday"),
    )
    name_parts = F.split(folded("name"), " ", 2)
    fields = normalized.withColumns(
        {
            "given_name": F.get(name_parts, 0),
            "family_name": F.get(name_parts, 1),
            "email": folded("email"),
            "address": folded("address"),
        }
    )
    null_mask = sum(
        F.isnull(field).cast("int") * 2**index for index, field in enumerate(FIELDS)
    )
    signature = F.xxhash64(
        *(F.when(_pattern_has_field(i), F.col(field)) for i, field in enumerate(FIELDS))
    )
    return (
        fields.withColumn(
            "pattern", F.explode(F.sequence(F.lit(1), F.lit(len(_PATTERNS) - 1)))
        )
        .where(F.col("pattern").bitwiseAND(null_mask) == 0)
        .select(*id_cols, "pattern", signature.alias("signature"))
    )


def count_pairs_per_pattern(superset_counts: np.ndarray) -> np.ndarray:
    """Compute the exact pair count for each pattern by inclusion-exclusion.

    ``superset_counts`` holds the number of pairs that agree on at least each pattern's fields.
    """
    exact_counts = superset_counts.astype(float)
    for index in range(len(FIELDS)):
        patterns_without_field = _PATTERNS[_AGREEMENT_MATRIX[:, index] == 0]
        exact_counts[patterns_without_field] -= exact_counts[
            patterns_without_field + 2**index
        ]
    return np.maximum(exact_counts, 0)


def link_customers(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Find the best match for each distinct feed customer record whose key is not in ``customers``.

    ``agreeing_fields`` lists the matching fields, ``equal_candidates`` counts the tied candidates,
    and ``customer_id`` is the smallest id among them. ``match_probability`` is the probability that
    both records are the same person. Records with no candidate get a null id and probability 0.
    """
    business_key = CUSTOMER.business_key
    blocking_key = ["pattern", "signature"]
    existing_keys = customers.select(*business_key).distinct()
    unmatched = lookup_join(
        feed.select(*_RECORD_COLUMNS).distinct(),
        existing_keys,
        business_key,
        "left_anti",
    )
    # Only the record hash is replicated per pattern. Text columns are joined back after matching.
    records = materialize(unmatched.withColumn("record", row_hash(_RECORD_COLUMNS)))
    blocks = (
        _build_signatures(customers, CUSTOMER.id)
        .groupBy(*blocking_key)
        .agg(
            F.min(CUSTOMER.id).alias(CUSTOMER.id),
            F.count("*").alias("equal_candidates"),
        )
    )
    candidates = materialize(
        lookup_join(_build_signatures(records, "record"), blocks, blocking_key).drop(
            "signature"
        )
    )

    record_count = records.count()
    superset_counts = np.zeros(len(_PATTERNS))
    superset_counts[0] = record_count * customers.count()
    pair_counts = candidates.groupBy("pattern").agg(
        F.sum(F.col("equal_candidates").cast("double"))
    )
    for pattern, pair_count in pair_counts.collect():
        superset_counts[pattern] = pair_count
    model = LinkageModel.fit(count_pairs_per_pattern(superset_counts), record_count)

    scored = candidates.withColumn(
        "log_odds", F.get(F.lit(model.log_odds()), "pattern")
    )
    ranking_cols = ["log_odds", "pattern", CUSTOMER.id, "equal_candidates"]
    return records.join(
        max_row_per_key(scored, ["record"], ranking_cols), "record", "left"
    ).select(
        *_RECORD_COLUMNS,
        CUSTOMER.id,
        concat_matching_names(
            {field: _pattern_has_field(i) for i, field in enumerate(FIELDS)}
        ).alias("agreeing_fields"),
        F.coalesce("equal_candidates", F.lit(0)).alias("equal_candidates"),
        F.expr("coalesce(1 / (1 + exp(-log_odds)), 0)").alias("match_probability"),
    )
