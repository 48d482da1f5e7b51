import re
from dataclasses import replace

import pytest

from scansift.llm.license_rules import COMMON_LICENSES, SENTENCES
from scansift.llm.licenses import scan_licenses
from scansift.llm.queries import license_scan, read_corpus_table
from tests.llm.corpus import (
    assert_passed_through,
    make_documents,
    make_edge_case_rows,
    plan_of,
    generate_prose,
    with_conflicting_columns,
)

# Synthetic notices built from sentences in public licenses.
BSD = """/* Copyright (c) 2020 Someone. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
ENDORSEMENT = """ * 3. Neither the name of Someone nor the names of its contributors may be used to
 *    endorse or promote products derived from this software without specific prior permission.
"""
PERMISSION = "Permission is hereby granted, free of charge, to any person obtaining a copy of it."
NOTICE = "The above copyright notice and this permission notice shall be included in all copies."
CASES = {
    "two clauses": (BSD, ["BSD-2-Clause"], "permissive"),
    "the longer rule first": (BSD + ENDORSEMENT, ["BSD-3-Clause"], "permissive"),
    "both": (BSD + ENDORSEMENT + BSD, ["BSD-2-Clause", "BSD-3-Clause"], "permissive"),
    "prose between": (f"{PERMISSION} Have fun. {NOTICE}", ["MIT"], "permissive"),
    "wrong order": (f"{NOTICE} {PERMISSION}", [], None),
    "an added condition": (
        f"{PERMISSION} This licence ends in May. {NOTICE}",
        [],
        None,
    ),
    "spelling": ("# RELEASED  under\n# the MIT Licence", ["MIT"], "permissive"),
    "denial": ("This is not licensed under the MIT License.", [], None),
    "a name alone": ("They studied licensing at MIT under a GPL 3 expert.", [], None),
    "version": ("Licensed under GPLv2!", ["GPL-2.0"], "copyleft"),
    "lesser": (
        "Licensed under the Lesser General Public License v3.",
        ["LGPL-3.0"],
        "copyleft",
    ),
    "stop": (
        "It is subject to the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    "subject to a name": (
        "This is subject to CC BY-NC 4.0.",
        ["CC-BY-NC-4.0"],
        "non-commercial",
    ),
    "strictest": (
        "SPDX-License-Identifier: Apache-2.0\nLicensed under CC BY-NC 4.0",
        ["Apache-2.0", "CC-BY-NC-4.0"],
        "non-commercial",
    ),
    "twice": ("All rights reserved. " * 2, ["All-Rights-Reserved"], "proprietary"),
    "far in": (
        f"{generate_prose(1, 30_000)}\nLicensed under CC0.",
        ["CC0-1.0"],
        "public-domain",
    ),
}


@pytest.fixture(scope="module")
def scanned(spark):
    docs = make_documents(
        spark, [(None, text, name) for name, (text, *_) in CASES.items()]
    )
    return {row.source: row for row in scan_licenses(docs).collect()}


@pytest.mark.parametrize("name", CASES)
def test_detects_licenses_and_terms(scanned, name):
    assert (scanned[name].licenses, scanned[name].terms) == CASES[name][1:]


def test_sentences_are_listed_in_order(scanned):
    assert scanned["an added condition"].sentence_ids == [
        "mit-permission",
        "unknown",
        "mit-notice",
    ]


def test_keyword_prefilter_keeps_all_known_sentences(spark):
    # Synthetic notices: the literal text of each pattern, and each phrasing of a license grant.
    def make_notices(name: str) -> list[str]:
        if name.startswith("grant:"):
            prefixes = ("Subject to", "Subject to the terms of the", "Available under")
            license_id = name.removeprefix("grant:")
            return [
                f"{prefix} {license_id}."
                for prefix in (*prefixes, "SPDX-License-Identifier:")
            ]
        first_alternatives = re.sub(r"\(\?:([^|)]*)[^)]*\)", r"\1", SENTENCES[name])
        return [first_alternatives.replace("?", "").replace(r"\d{4}", "2020")]

    docs = make_documents(
        spark, [(None, text, name) for name in SENTENCES for text in make_notices(name)]
    )
    for ruleset in (replace(COMMON_LICENSES, keywords=[""]), COMMON_LICENSES):
        rows = scan_licenses(docs, ruleset).collect()
        assert [row.text for row in rows if row.sentence_ids != [row.source]] == []


def test_edge_case_rows_have_no_licenses(spark):
    result_df = scan_licenses(
        with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    )
    actual = [
        (row.sentence_ids, row.licenses, row.terms) for row in result_df.collect()
    ]
    assert actual == [([], [], None)] * len(make_edge_case_rows())
    assert_passed_through(result_df, "licenses terms")
    assert scan_licenses(make_documents(spark, [])).count() == 0


def test_query_detects_all_notices_in_sample_tables(spark, medium_dir):
    notices = {
        "All rights reserved": "All-Rights-Reserved",
        "Licensed under the Apache License, Version 2.0": "Apache-2.0",
        "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "licensed under the GNU General Public License, version 3": "GPL-3.0",
        "Released under the MIT": "MIT",
    }
    expected = {
        row.doc_id: ",".join(
            name for notice, name in notices.items() if notice in row.text
        )
        for row in read_corpus_table(spark, medium_dir).collect()
    }
    result_df = license_scan(spark, medium_dir)
    assert dict(result_df.select("doc_id", "licenses").collect()) == expected
    assert set(expected.values()) > set(notices.values())
    assert "Exchange" not in plan_of(result_df)
