"""Tests for sentence-level license detection. The copyright holders are fictional."""

import pytest

from tests.llm.texts import make_text
from tillhouse.llm.licenses import scan_licenses

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, subject to
the following conditions: The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED."""
BSD = """/* Copyright (c) 2020 Example Inc.
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
 * {}
 *
 * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS" AND ANY EXPRESS OR
 * IMPLIED WARRANTIES ARE DISCLAIMED. IN NO EVENT SHALL THE HOLDER BE LIABLE FOR ANY DAMAGES. */"""
BSD_ENDORSEMENT_CLAUSE = """3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse or
 * promote products derived from this software without specific prior written permission."""
GPL = """# This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
# Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
# option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
# WARRANTY. See the GNU General Public License for more details."""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS. See the License for the specific language governing permissions."""

# Case name -> (text, expected licenses, most restrictive license kind, number of unmatched legal sentences).
CASES = {
    "full MIT": (MIT, ["MIT"], "permissive", 0),
    "two clauses": (BSD.format(""), ["BSD-2-Clause"], "permissive", 0),
    "three clauses": (
        BSD.format(BSD_ENDORSEMENT_CLAUSE),
        ["BSD-3-Clause"],
        "permissive",
        0,
    ),
    "foreign clause": (
        BSD.format("3. Selling needs permission."),
        ["LicenseRef-AllRightsReserved"],
        "reserved",
        6,
    ),
    "GPL header": (GPL, ["GPL-3.0-or-later"], "copyleft", 0),
    "GPL line": (
        "It is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
        0,
    ),
    "short LGPL": ("Licence: LGPLv2.1+", ["LGPL-2.1-or-later"], "weak-copyleft", 0),
    "Apache header": (APACHE, ["Apache-2.0"], "permissive", 0),
    "abbreviation": (
        "Subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "weak-copyleft",
        0,
    ),
    "dual": (
        "// SPDX-License-Identifier: MIT OR Apache-2.0",
        ["Apache-2.0", "MIT"],
        "permissive",
        0,
    ),
    "after junk": (
        "menu | home | ***\nLicensed under CC BY-NC 4.0.",
        ["CC-BY-NC-4.0"],
        "restricted",
        0,
    ),
    "spelled out": (
        "Text is available under the Creative Commons Attribution-ShareAlike License 3.0.",
        ["CC-BY-SA-3.0"],
        "copyleft",
        0,
    ),
    "far apart": (
        f"Released under the MIT License. {make_text(1, 100_000)}\nLicensed under CC BY-ND 4.0.",
        ["CC-BY-ND-4.0", "MIT"],
        "restricted",
        0,
    ),
    "denied": ("This file is not licensed under the MIT License.", [], "unknown", 1),
    "mentioned": ("She studied at MIT and lost her driving licence.", [], "unknown", 1),
    "plain": (make_text(2, 100), [], "none", 0),
    "empty": ("", [], "none", 0),
    "null": (None, [], "none", 0),
}


@pytest.fixture(scope="module")
def scanned(spark):
    docs = spark.createDataFrame(
        [(name, case[0]) for name, case in CASES.items()], "row string, text string"
    )
    return {
        result.row: result
        for result in scan_licenses(docs.selectExpr("*", "1 AS notices")).collect()
    }


@pytest.mark.parametrize("name", CASES)
def test_detects_licenses(scanned, name):
    result = scanned[name]
    assert (
        result.licenses,
        result.license_kind,
        len(result.unmatched_sentences),
    ) == CASES[name][1:]


def test_notices_include_sentence_range_and_evidence(scanned):
    first_notice, last_notice = scanned["far apart"].notices
    assert tuple(first_notice) == (
        "MIT",
        "permissive",
        0,
        0,
        "Released under the MIT License.",
    )
    assert (last_notice.first_sentence, last_notice.evidence) == (
        8335,
        "Licensed under CC BY-ND 4.0.",
    )
    assert [
        (notice.first_sentence, notice.last_sentence)
        for notice in scanned["full MIT"].notices
    ] == [(0, 2)]
