"""Detect benchmark passages in training documents, allowing for word substitutions.

A spaced seed hashes the tokens selected by a fixed mask and ignores the rest. The masks are chosen
so that, wherever substitutions occur in a window, at least one mask placement avoids all of them
(Kucherov et al., "Multiseed Lossless Filtration", 2005). Document seeds are joined with benchmark
seeds, and the windows around each hit are compared token by token.

That comparison depends only on a hit's context (its surrounding tokens). Each distinct context is
therefore verified once, however many documents share it, and documents are joined only to the
benchmark items they contain.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.documents import DOCUMENT_KEY, key_columns, matches, exclude_by_key
from stallbook.operators.joins import lookup_join, union_all
from stallbook.operators.projections import select_once
from stallbook.scratch import materialize

# Maximum number of seed hashes to broadcast at once. Larger benchmarks require multiple scans.
SEEDS_PER_SCAN = 4_000_000

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _hashed_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class OverlapConfig:
    """Contamination criteria: ``window`` aligned tokens with at most ``substitutions`` mismatches.

    In ``masks``, '#' marks a hashed token and '-' an ignored one. The masks are validated to
    detect every such overlap.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("##-####", "##--#-###")

    def __post_init__(self):
        if not all(mask.startswith("#") and mask.endswith("#") for mask in self.masks):
            raise ValueError("a mask must start and end with '#'")
        placements = [
            {shift + offset for offset in _hashed_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {mismatches}"
                )

    @property
    def shortest_mask(self) -> int:
        return min(map(len, self.masks))

    @property
    def reach(self) -> int:
        """Maximum number of tokens that can precede a seed within a window."""
        return self.window - self.shortest_mask


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    seeds_per_scan: int = SEEDS_PER_SCAN,
) -> DataFrame:
    """Return one row per overlapping pair of document and ``benchmark`` item (item_id, text).

    Each row has the document key, ``item_id``, ``share`` (fraction of the item's windows found in
    the document), and the zero-based ``first_token`` and ``last_token`` matched in the document.

    Tokens are lowercased runs of letters and digits. An item shorter than a window is matched over
    its full length, with one fewer substitution allowed per missing token. An item shorter than
    every mask is indistinguishable from ordinary prose and never matches, nor does null or empty
    text. Duplicate rows on either side count once, and other columns are ignored.
    """
    items = select_once(benchmark, "item_id", _tokens().alias("tokens"))
    item_seeds = materialize(
        _explode_seeds(items, overlap)
        .select(
            "item_id",
            "at",
            F.size("tokens").alias("length"),
            *_seed_context_columns("item", overlap),
        )
        .distinct()
    )
    n_scans = max(1, math.ceil(item_seeds.count() / seeds_per_scan))
    doc_seeds = _explode_seeds(
        select_once(docs, *key_columns(), _tokens().alias("tokens")), overlap
    )
    context_hash = F.unhex(F.md5(F.concat_ws(" ", "seed", "doc_lead", "doc_tokens")))

    def find_seed_hits(scan_index: int) -> DataFrame:
        scan_seeds = (
            item_seeds.where(F.pmod("seed", F.lit(n_scans)) == scan_index)
            .select("seed")
            .distinct()
        )
        hits = doc_seeds.join(F.broadcast(scan_seeds), "seed", "left_semi")
        return materialize(
            hits.select(
                *DOCUMENT_KEY, "at", *_seed_context_columns("doc", overlap)
            ).withColumn("context", context_hash)
        )

    all_hits = union_all(map(find_seed_hits, range(n_scans)))
    contexts = all_hits.drop(*DOCUMENT_KEY, "at").distinct()
    windows = _verified_windows(lookup_join(contexts, item_seeds, ["seed"]), overlap)
    hit_positions = all_hits.groupBy(*DOCUMENT_KEY, "context").agg(
        F.min("at").alias("first_at"), F.max("at").alias("last_at")
    )
    return (
        lookup_join(hit_positions, windows, ["context"])
        .groupBy(*DOCUMENT_KEY, "item_id")
        .agg(
            F.expr("size(collect_set(item_start)) / max(length - width + 1) AS share"),
            F.expr("min(first_at - back) AS first_token"),
            F.expr("max(last_at - back + width - 1) AS last_token"),
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, matched ``item_ids`` and ``max_share`` per row.

    See :func:`find_overlaps`. An item with a null id sets the flag but is omitted from ``item_ids``.
    """
    overlaps = find_overlaps(docs, benchmark, overlap)
    doc_overlaps = overlaps.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("share").alias("share"),
    )
    return lookup_join(
        docs.select(*key_columns()),
        doc_overlaps,
        DOCUMENT_KEY,
        "left",
        nulls_match=True,
    ).selectExpr(
        "doc_id",
        "share IS NOT NULL AS contaminated",
        "ifnull(item_ids, array()) AS item_ids",
        "ifnull(share, 0) AS max_share",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the documents matched by :func:`find_overlaps`, leaving other rows unchanged."""
    contaminated_keys = (
        find_overlaps(docs, benchmark, overlap).select(*DOCUMENT_KEY).distinct()
    )
    return exclude_by_key(docs, materialize(contaminated_keys))


def _tokens() -> Column:
    return matches(F.lower("text"), _TOKEN_PATTERN)


def _explode_seeds(df: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Explode ``df`` into one row per ``seed`` of its ``tokens``, with the position in ``at``."""
    seed_exprs = []
    for mask_index, mask in enumerate(overlap.masks):
        hash_args = ", ".join(
            f"tokens[at + {offset}]" for offset in _hashed_offsets(mask)
        )
        seed_exprs.append(
            f"if(at + {len(mask)} <= size(tokens), xxhash64({mask_index}, {hash_args}), NULL)"
        )
    return (
        df.where(F.size("tokens") >= overlap.shortest_mask)
        .selectExpr(
            "*", f"explode(sequence(0, size(tokens) - {overlap.shortest_mask})) AS at"
        )
        .selectExpr("*", f"explode(array({', '.join(seed_exprs)})) AS seed")
        .where("seed IS NOT NULL")
    )


def _seed_context_columns(prefix: str, overlap: OverlapConfig) -> list[Column]:
    """Return columns for a seed, its offset in the context, and the tokens its windows can cover."""
    seed_offset = f"least(at, {overlap.reach})"
    context_length = overlap.reach + overlap.window
    return [
        F.col("seed"),
        F.expr(f"{seed_offset} AS {prefix}_lead"),
        F.expr(
            f"slice(tokens, at - {seed_offset} + 1, {context_length}) AS {prefix}_tokens"
        ),
    ]


def _verified_windows(aligned: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return each context's windows that fit within both texts and have enough matching tokens.

    A window starts ``back`` tokens before its seed, and at ``item_start`` in the item.
    """
    match_count_sql = " + ".join(
        f"if({offset} < width AND get(doc_tokens, doc_lead - back + {offset})"
        f" = get(item_tokens, item_lead - back + {offset}), 1, 0)"
        for offset in range(overlap.window)
    )
    return (
        aligned.withColumn("width", F.least("length", F.lit(overlap.window)))
        .withColumn("back", F.expr("explode(sequence(0, least(doc_lead, item_lead)))"))
        .where(
            "doc_lead - back + width <= size(doc_tokens) AND at - back + width <= length"
        )
        .where(
            f"{match_count_sql} >= least(width, {overlap.window - overlap.substitutions})"
        )
        .selectExpr(
            "context", "item_id", "length", "width", "back", "at - back AS item_start"
        )
    )
