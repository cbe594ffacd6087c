"""Tests for license detection. All notices are synthetic, based on the public license texts."""

from stallbook.llm.license_rules import RULES, SENTENCE_PATTERNS, UNKNOWN
from stallbook.llm.licenses import scan_licenses
from stallbook.llm.queries import license_scan
from tests.llm.corpora import (
    documents,
    sorted_rows,
    uses_python_udf,
    with_conflicting_columns,
)

BSD_GRANT = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY_CLAUSE = " * 2. Redistributions in binary form must reproduce the above\n * copyright notice.\n"
BSD_ENDORSEMENT_CLAUSE = """ * 3. No name may be used to endorse or promote products derived from this software
 * without specific prior written permission.
"""
COPYRIGHT_NOTICE = " * Copyright (c) 2020 Nobody. All rights reserved.\n *\n"
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of it. "
MIT_NOTICE = (
    "This copyright notice and this permission notice shall be included in all copies. "
)
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GNU_NOTICE_TEMPLATE = """# You can redistribute it and/or modify it under the terms of the GNU {} Public
# License as published by the Free Software Foundation; either version {} of the License."""

CASES = [
    (
        COPYRIGHT_NOTICE
        + BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_ENDORSEMENT_CLAUSE,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        COPYRIGHT_NOTICE + BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE,
        ["BSD-2-Clause"],
        "permissive",
    ),
    (
        BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE,
        ["LicenseRef-Unknown"],
        "unknown",
    ),
    (MIT_GRANT + MIT_NOTICE + WARRANTY_DISCLAIMER, ["MIT"], "permissive"),
    (MIT_GRANT + WARRANTY_DISCLAIMER, ["MIT-0"], "permissive"),
    ("Some prose\nReleased under the MIT Licence.\nMore prose.", ["MIT"], "permissive"),
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"], "permissive"),
    ("// SPDX-License-Identifier: GPL-2.0\nint main;", ["GPL-2.0"], "copyleft"),
    (
        "This is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    ("Licensed under GPLv3", ["GPL-3.0"], "copyleft"),
    (GNU_NOTICE_TEMPLATE.format("General", "2"), ["GPL-2.0"], "copyleft"),
    (
        GNU_NOTICE_TEMPLATE.format("Lesser General", "2.1"),
        ["LGPL-2.1"],
        "weak_copyleft",
    ),
    (GNU_NOTICE_TEMPLATE.format("Affero General", "3"), ["AGPL-3.0"], "copyleft"),
    (
        "Subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    (
        "Available under a Creative Commons Attribution-ShareAlike license",
        ["CC-BY-SA"],
        "copyleft",
    ),
    (
        "This work is in the public domain.",
        ["LicenseRef-Public-Domain"],
        "public_domain",
    ),
    (
        "License: MIT. Text licensed under CC BY-ND 3.0.",
        ["CC-BY-ND-3.0", "MIT"],
        "restricted",
    ),
    (COPYRIGHT_NOTICE, ["LicenseRef-All-Rights-Reserved"], "proprietary"),
    ("TOUS DROITS RÉSERVÉS.", ["LicenseRef-All-Rights-Reserved"], "proprietary"),
    ("Released under the Teapot License.", ["LicenseRef-Unknown"], "unknown"),
    ("This is not licensed under the MIT License.", [], "none"),
    ("A driving licence is needed at MIT. The MIT License is short.", [], "none"),
]


def test_detects_licenses_from_ordered_sentence_matches(spark):
    result = scan_licenses(
        documents(spark, enumerate(text for text, *_ in CASES))
    ).collect()
    assert [
        (row.text, row.licenses, row.license_category) for row in sorted(result)
    ] == CASES


def test_rules_reference_only_known_sentence_patterns():
    assert {name for rule in RULES for name in rule.sentences.split()} <= {
        *SENTENCE_PATTERNS,
        UNKNOWN,
    }


def test_handles_edge_case_rows(spark):
    notice = "© 2024 Nobody. Released under the MIT License."
    rows = [
        (1, None),
        (2, ""),
        (None, notice),
        (None, notice),
        (3, "Words. " * 200_000 + notice),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "licenses results")

    result_df = scan_licenses(docs_df).select(
        "doc_id", "licenses", "license_sentences", "results"
    )

    assert sorted_rows(result_df.collect()) == sorted_rows(
        [
            *[(doc_id, [], [], "extra") for doc_id in (1, 2)],
            *[
                (doc_id, ["MIT"], ["copyright", "mit_name"], "extra")
                for doc_id in (None, None, 3)
            ],
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_license_scan_query_finds_all_notices_without_python_udfs(spark, small_dir):
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    expected_ids_df = docs_df.where(
        "text RLIKE '(?i)licensed? |license[.]|rights reserved'"
    )[["doc_id"]]
    result_df = license_scan(spark, small_dir)
    detected_ids_df = result_df.where(
        "license_category NOT IN ('none', 'unknown')"
    ).select("doc_id")
    assert (
        sorted_rows(detected_ids_df.collect())
        == sorted_rows(expected_ids_df.collect())
        != []
    )
    assert not uses_python_udf(result_df)
