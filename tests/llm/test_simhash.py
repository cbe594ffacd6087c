import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from stallbook.llm.queries import simhash_groups
from stallbook.llm.simhash import (
    drop_near_duplicates,
    fingerprint_components,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    documents,
    sorted_rows,
    random_text,
    table,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def reference_components(fingerprints, max_distance):
    """Map each key of ``fingerprints`` to its connected component's smallest key by brute force."""
    groups = {key: {key} for key in fingerprints}
    for left, right in combinations(fingerprints, 2):
        is_match = (
            (fingerprints[left] ^ fingerprints[right]) % 2**64
        ).bit_count() <= max_distance
        if is_match and groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return {key: min(group) for key, group in groups.items()}


def test_simhash_groups_query_matches_brute_force_reference(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    fingerprints = {row.doc_id: reference_fingerprint(row.text) for row in docs}
    components = reference_components(fingerprints, 3)

    assert sorted_rows(simhash_groups(spark, small_dir).collect()) == sorted_rows(
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    )


@pytest.mark.parametrize(("max_distance", "longest_list"), [(3, 512), (3, 3), (1, 8)])
def test_bucket_splitting_preserves_connected_components(
    spark, max_distance, longest_list
):
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(8)]
    for i in range(400):
        # Confine half the mutations to two bytes so buckets stay large up to the last split position.
        bits = rng.sample(range(16 if i % 2 else 64), rng.randint(1, 5))
        fingerprints.append(rng.choice(fingerprints) ^ sum(1 << bit for bit in bits))
    fingerprints = [value - 2**63 for value in fingerprints]
    expected = reference_components(dict(zip(fingerprints, fingerprints)), max_distance)

    fingerprints_df = table(spark, zip(fingerprints), fingerprint=pa.int64())
    result = fingerprint_components(
        fingerprints_df, max_distance, longest_list
    ).collect()

    assert sorted_rows(result) == sorted_rows(
        item for item in expected.items() if item[0] != item[1]
    )


@pytest.fixture
def odd_rows():
    long_text = random_text(random.Random(2), 80_000)
    return [
        (7, None),
        (5, ""),
        (6, " \n"),
        (1, "Two Words"),
        (1, "Two Words"),
        (None, "two\twords"),
        (1, "É"),
        (2, "é"),
        (None, "alone"),
        (4, long_text),
        (3, long_text + " more"),
    ]


def test_assigns_edge_case_rows_to_expected_groups(spark, odd_rows):
    docs = with_conflicting_columns(
        documents(spark, odd_rows), "fingerprint root group component_id text_key"
    )
    expected_groups = [5, 5, 5, 1, 1, 1, 1, 2, None, 3, 3]

    result = near_duplicate_groups(docs).collect()

    assert sorted_rows(
        (doc_id, value % 2**64, group) for doc_id, value, group in result
    ) == sorted_rows(
        (doc_id, reference_fingerprint(text), group)
        for (doc_id, text), group in zip(odd_rows, expected_groups)
    )


def test_keeps_exactly_one_row_per_group(spark, odd_rows):
    docs = with_conflicting_columns(documents(spark, odd_rows), "key document")
    result = drop_near_duplicates(docs).select("doc_id", "text", "key").collect()
    assert sorted_rows(result) == sorted_rows(
        (*odd_rows[i], "extra") for i in (1, 3, 6, 7, 8, 10)
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_deduplicates_many_identical_rows(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    duplicated_rows = [(None, "a row without an id"), (1, None)]
    docs = documents(
        spark, [*duplicated_rows * 1000, (2, "this one comes only once"), (3, "")]
    )

    result = drop_near_duplicates(docs).select("doc_id", "text").collect()

    assert sorted_rows(result) == sorted_rows(
        [*duplicated_rows, (2, "this one comes only once")]
    )
