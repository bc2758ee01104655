import pytest

from partyframe.llm.license_rules import Rule, RuleSet
from partyframe.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    with_clashing_columns,
)
from tests.support import get_physical_plan

# The copyright holders and years in these notices are fictitious.
BSD_GRANT = """ * Copyright (c) 2019 Example Org. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = " * 1. Redistributions of source code must retain the above copyright\n *    notice and this list.\n"
BSD_BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_NON_ENDORSEMENT = """ * 3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse
 *    or promote products derived from this software without specific prior written permission.
"""
MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software, to deal in it without restriction, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
GNU_HEADER = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU {} Public License as published by
# the Free Software Foundation; either version {} of the License, or
# (at your option) any later version."""

NOTICES = [
    (
        BSD_GRANT + BSD_SOURCE + BSD_BINARY + BSD_NON_ENDORSEMENT,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (BSD_GRANT + BSD_SOURCE + BSD_BINARY, ["BSD-2-Clause"], "permissive"),
    (BSD_BINARY + BSD_SOURCE, [], "unknown"),
    (MIT_TEXT, ["MIT"], "permissive"),
    (GNU_HEADER.format("General", "2"), ["GPL-2.0-or-later"], "copyleft"),
    (GNU_HEADER.format("Lesser General", "2.1"), ["LGPL-2.1-or-later"], "copyleft"),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    (
        "no full stop here\nLicensed under the Apache License, Version 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "noncommercial"),
    (
        "Licenced under a Creative Commons Attribution-ShareAlike 4.0 licence",
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: AGPL-3.0-or-later",
        ["AGPL-3.0-or-later"],
        "copyleft",
    ),
    ("ALL RIGHTS RESERVED", ["LicenseRef-All-Rights-Reserved"], "proprietary"),
    (
        "Released under the MIT License. Data is available under CC BY 4.0.",
        ["CC-BY-4.0", "MIT"],
        "permissive",
    ),
    (
        "Some prose. " * 20_000 + "Released under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    ("This file is not licensed under the MIT License.", [], "none"),
    ("Er kam mit dem Rad. She lost her driving license at MIT.", [], "none"),
]


@pytest.fixture(scope="module")
def scanned(spark):
    docs = documents(
        spark, [(index, notice[0]) for index, notice in enumerate(NOTICES)]
    )
    return {row.doc_id: row for row in scan_licenses(docs).collect()}


@pytest.mark.parametrize("index", range(len(NOTICES)))
def test_detects_license_notices(scanned, index):
    _, licenses, category = NOTICES[index]
    row = scanned[index]
    assert (row.licenses, row.license, row.category) == (
        licenses,
        next(iter(licenses), None),
        category,
    )


def test_matched_sentence_ids_are_in_document_order(scanned):
    assert scanned[2].sentence_ids == ["bsd_binary", "bsd_source"]
    assert scanned[3].sentence_ids == ["mit_grant", "mit_notice", "no_warranty"]


def test_custom_rules_enforce_sentence_order_and_proximity(spark):
    rule_set = RuleSet(
        ("may",),
        {"use": "you may use it", "sell": "may not sell"},
        (Rule("Own", "own", ("use", "sell")),),
    )
    texts = [
        "You may use it. So. You may not sell.",
        "You may not sell. You may use it.",
    ]
    texts.append("You may use it. A. B. C. You may not sell.")
    actual = (
        scan_licenses(documents(spark, enumerate(texts)), rule_set)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.license for row in actual] == ["Own", None, None]


def test_edge_case_rows_have_no_license(spark):
    actual = scan_licenses(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, None, "none", [], []) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert scan_licenses(documents(spark, [])).collect() == []


def test_scan_plan_has_no_shuffle_or_python_udf(spark):
    plan = get_physical_plan(
        scan_licenses(spark.range(3).selectExpr("id as doc_id", "string(id) as text"))
    )
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
