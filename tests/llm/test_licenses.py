"""Tests for detecting license notices in source files and web pages. Copyright holder names are fictional."""

import re

from pyspark.sql import functions as F

from faregauge.llm import jobs
from faregauge.llm.license_rules import RULES, SENTENCE_PATTERNS
from faregauge.llm.licenses import scan_licenses
from tests.llm.corpus import TEXTS_SCHEMA, make_docs, prose
from tests.support import make_df, physical_plan, collect_sorted_rows

BSD_PREAMBLE = """ * Copyright (c) 2020 Example Ltd. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = " * 3. The name of Example may not be used to endorse or promote products derived from this software.\n"
MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software:\n\n"
GPL = "# You can share it and/or modify it under the terms of the GNU General\r\n# Public License as published by "
NOTICES = {
    BSD_PREAMBLE + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE: ["BSD-2-Clause"],
    BSD_PREAMBLE
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE: ["BSD-3-Clause"],
    (BSD_PREAMBLE + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE) * 2
    + BSD_ENDORSEMENT_CLAUSE: ["BSD-2-Clause", "BSD-3-Clause"],
    BSD_PREAMBLE + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE: ["All-Rights-Reserved"],
    f"{BSD_PREAMBLE}{BSD_SOURCE_CLAUSE}You must pay us.\n{BSD_BINARY_CLAUSE}": [
        "All-Rights-Reserved"
    ],
    f"{MIT}The above copyright notice and this permission notice shall be included in all copies.": [
        "MIT"
    ],
    f'{MIT}THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.': ["MIT-0"],
    f"{GPL}the Free Software Foundation; either version 2 of the License, or any later version.": [
        "GPL-2.0-or-later"
    ],
    f"{GPL}the Free Software Foundation.": ["GPL"],
    "Licensed under GPL v2. Or, at your option, any later version.": [
        "GPL-2.0-or-later"
    ],
    "Licensed under GPL v3. Version 3 or later.": ["GPL-3.0-or-later"],
    f'{MIT}THE SOFTWARE IS PROVIDED "AS IS".': ["MIT-0"],
    f'{MIT}It comes on an "AS IS" BASIS.': ["MIT-0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0"
    ],
    "// SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1-or-later"],
    "Released under AGPLv3": ["AGPL-3.0"],
    "Licensed under the Apache Licence, Version 2.0 (the “Licence”).": ["Apache-2.0"],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL"
    ],
    "Licensed under CC BY 4.0.": ["CC-BY"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC"],
    "Text is available under a Creative Commons Attribution-NonCommercial-ShareAlike License.": [
        "CC-BY-NC-SA"
    ],
    "Copyright 2021 Example\nAll rights reserved\nReleased under the MIT License": [
        "MIT"
    ],
    "Licensed under the Example Community License.": ["Unknown"],
    "This is not licensed under the MIT License. They lost their driving licence at MIT.": [],
}
GRANT_PHRASES = [
    *(
        f"{verb} under"
        for verb in (
            "licensed",
            "released",
            "distributed",
            "available",
            "published",
            "modify it",
        )
    ),
    "spdx license identifier",
    "governed by",
    "subject to",
]
LICENSE_NAMES = {
    "mit": "mit",
    "isc": "isc",
    "bsd2": "bsd 2 clause",
    "bsd3": "new bsd",
    "unlicense": "unlicense",
    "apache2": "apache 2",
    "mpl": "mpl",
    "gpl2": "gpl 2",
    "gpl3": "gpl 3",
    "gpl": "gpl",
    "lgpl2": "lgpl 2",
    "lgpl3": "lgpl 3",
    "lgpl": "lgpl",
    "agpl3": "agpl 3",
    "cc0": "cc0",
    "cc_by": "cc by",
    "cc_by_sa": "cc by sa",
    "cc_by_nd": "cc by nd",
    "cc_by_nc": "cc by nc",
    "cc_by_nc_sa": "cc by nc sa",
    "cc_by_nc_nd": "cc by nc nd",
}
# Minimal examples for each sentence pattern. Unlisted patterns are literal text and serve as their own example.
LICENSE_PHRASES = {
    **{
        f"{key}_named": [f"{grant} {name}" for grant in GRANT_PHRASES]
        for key, name in LICENSE_NAMES.items()
    },
    "copyright": ["copyright 2020"],
    "public_domain": ["is in the public domain"],
    "no_warranty": [
        "provided as is",
        "provided by example as is",
        "without any warranty",
        "on an as is basis",
    ],
    "isc_permission": [
        "permission to use copy modify and distribute this software for any purpose with or"
    ],
    "or_later": [
        "any later version",
        "or at your option any later version",
        "2 or later",
    ],
}


def test_classifies_notices_by_sentence_content_and_order(spark):
    actual = collect_sorted_rows(
        scan_licenses(make_docs(spark, NOTICES)).select("doc_id", "licenses")
    )
    assert actual == list(enumerate(NOTICES.values()))


def test_each_sentence_pattern_matches_in_isolation(spark):
    examples = [
        (name, text)
        for name, pattern in SENTENCE_PATTERNS.items()
        for text in LICENSE_PHRASES.get(name, [pattern])
    ]
    sentences_by_doc = dict(
        collect_sorted_rows(
            scan_licenses(make_docs(spark, [text for _, text in examples])).select(
                "doc_id", "sentences"
            )
        )
    )
    assert [
        text
        for doc_id, (name, text) in enumerate(examples)
        if name not in sentences_by_doc[doc_id].split()
    ] == []


def test_handles_edge_cases_and_selects_most_restrictive_license(spark):
    long_text = f"Licensed under CC BY-NC 4.0. {prose(0, 200_000)}\nReleased under the MIT License."
    rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, "\n" * 100_000 + "rights " + ". " * 100_000),
        (3, long_text),
    ]
    docs = make_df(spark, rows, TEXTS_SCHEMA).withColumns(
        {"sentences": F.lit(1), "rules": F.lit(2)}
    )
    assert collect_sorted_rows(scan_licenses(docs)) == [
        *((doc_id, None, None, [], "") for doc_id in (None, 1, 1, 2)),
        (
            3,
            "CC-BY-NC",
            "non_commercial",
            ["CC-BY-NC", "MIT"],
            "cc_by_nc_named _ mit_named",
        ),
    ]
    assert scan_licenses(make_docs(spark, [])).isEmpty()


def test_rules_reference_only_known_sentence_patterns():
    assert {name for rule in RULES for name in rule.sentences.split()} <= {
        *SENTENCE_PATTERNS,
        "unknown_grant",
    }


def test_report_finds_all_notices_without_python_udfs_or_shuffle(spark, sample_dir):
    report = jobs.license_report(spark, sample_dir)
    assert not re.search("Python|Pandas|Arrow|Exchange", physical_plan(report))
    docs = jobs.read_corpus_table(spark, sample_dir, "documents")
    docs_with_notice = docs.where(
        F.col("text").rlike("(?i)(licensed|released) under|all rights reserved")
    ).select("doc_id")
    assert collect_sorted_rows(
        report.where(F.col("category") != "unknown").select("doc_id")
    ) == collect_sorted_rows(docs_with_notice)
