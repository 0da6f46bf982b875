"""Tests for detecting license notices in web pages and source files."""

import re

from tallyhouse.llm import jobs
from tallyhouse.llm.license_rules import RULES, SENTENCE_PATTERNS
from tallyhouse.llm.licenses import scan_licenses
from tests.llm.support import (
    make_documents_df,
    get_executed_plan,
    generate_text,
    with_clashing_columns,
)
from tests.support import read_input, get_sample_folder, to_sorted_tuples

BSD = """/* Copyright (c) 2001 Some One. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice in the documentation.
"""
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of the holder may be used to endorse or promote products
 *    derived from this software without specific prior written permission.
"""
MIT = """# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software, to deal in it without restriction, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all
# copies or substantial portions of the Software.
"""
GPL = """This program is free software; you can redistribute it and/or modify it under the terms of the
GNU General Public License as published by the Free Software Foundation; either version 2 of the License."""

CASES = [
    (None, [], None),
    ("", [], None),
    (BSD, ["BSD-2-Clause"], "permissive"),
    (BSD + BSD_ENDORSEMENT_CLAUSE, ["BSD-3-Clause"], "permissive"),
    (
        BSD.replace(" * 2.", " * Ask for permission first.\n * 2."),
        ["LicenseRef-All-Rights-Reserved"],
        "proprietary",
    ),
    (MIT, ["MIT"], "permissive"),
    ("\n\n".join(reversed(MIT.split("#\n"))), [], None),
    (GPL, ["GPL-2.0"], "copyleft"),
    (GPL.replace("GNU", "GNU Lesser").replace("2", "2.1"), ["LGPL-2.1"], "copyleft"),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: ISC\n// SPDX-License-Identifier: AGPL-3.0-only",
        ["ISC", "AGPL-3.0"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: MIT AND GPL-3.0-or-later",
        ["MIT", "GPL-3.0"],
        "copyleft",
    ),
    (
        "SPDX-License-Identifier: ((Apache-2.0 WITH LLVM-exception) OR ISC) AND (MIT OR MPL-2.0)\nRed or GPL-3.0",
        ["Apache-2.0", "ISC", "MIT", "MPL-2.0"],
        "copyleft",
    ),
    (
        "MIT or GPL-3.0 were considered\nSPDX-License-Identifier: ISC",
        ["ISC"],
        "permissive",
    ),
    (
        "Licensed under a Creative Commons Attribution-NonCommercial 3.0 License.",
        ["CC-BY-NC-3.0"],
        "restricted",
    ),
    (
        "Licensed under Creative Commons Attribution-No Derivative Works 2.5.",
        ["CC-BY-ND-2.5"],
        "restricted",
    ),
    (
        "Available under the Creative Commons Attribution-ShareAlike License 4.0",
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    (
        "Released under CC BY 2.0. Released under CC BY-NC.",
        ["CC-BY-2.0", "LicenseRef-CC-BY-NC"],
        "restricted",
    ),
    (
        "Licenced under CC BY-NC-SA 4.0. Released under the MIT licence. " * 2,
        ["CC-BY-NC-SA-4.0", "MIT"],
        "restricted",
    ),
    (
        "It is not licensed under the MIT License. Sie kam mit dem Zug. A driving license expires.",
        [],
        None,
    ),
    (
        f"{generate_text(1, 200_000)}\nThis work is in the public domain",
        ["LicenseRef-Public-Domain"],
        "public-domain",
    ),
]


def test_detects_licenses_by_ordered_sentence_matches(spark):
    rows = [(doc_id, case[0]) for doc_id, case in enumerate(CASES)]
    result_df = scan_licenses(
        with_clashing_columns(make_documents_df(spark, [(None, None), rows[0], *rows]))
    )
    expected = [(doc_id, *case[1:]) for doc_id, case in enumerate(CASES)]
    assert to_sorted_tuples(result_df, "doc_id", "licenses", "category") == [
        (None, [], None),
        expected[0],
        *expected,
    ]


def test_returns_matched_sentence_ids(spark):
    expected = ["copyright", "rights-reserved", "bsd-grant", "bsd-source", "bsd-binary"]
    assert to_sorted_tuples(
        scan_licenses(make_documents_df(spark, [(1, BSD)])), "sentence_ids"
    ) == [(expected,)]


def test_rules_reference_only_known_sentence_patterns():
    assert {
        step.removesuffix("?") for rule in RULES for step in rule.sentences.split()
    } <= SENTENCE_PATTERNS.keys()


def test_job_detects_sample_licenses_without_python_udfs_or_shuffle(spark):
    phrases = {
        "GPL-3.0": "under the gnu general public license version 3",
        "CC-BY-NC-4.0": "licensed under cc by nc 4",
        "MIT": "released under the mit",
        "Apache-2.0": "licensed under the apache license version 2",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
    }
    sample_dir = get_sample_folder("sf0.01")
    result_df = jobs.document_licenses(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result_df))
    texts = {
        row["doc_id"]: re.sub(r"\W+", " ", row["text"].lower())
        for row in read_input(sample_dir, "documents")
    }
    expected = {
        (doc_id, name)
        for doc_id, text in texts.items()
        for name, phrase in phrases.items()
        if phrase in text
    }
    assert expected
    detected = to_sorted_tuples(
        result_df.filter("licenses <> ''"), "doc_id", "licenses"
    )
    assert {
        (doc_id, name) for doc_id, names in detected for name in names.split(",")
    } == expected
