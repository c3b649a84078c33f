"""Tests for licence detection, using synthetic notices based on standard public licence wording."""

import random

import pyarrow.compute as pc
import pytest

from reelrank.llm import queries
from reelrank.llm.license_rules import LICENSE_CUE_PATTERN
from reelrank.llm.licenses import recognise, scan_licenses
from reelrank.sources.tables import read_table
from tests.llm.support import (
    assert_keeps_clashing_columns,
    make_documents_df,
    make_edge_case_documents,
    random_text,
    with_clashing_columns,
)

BSD_GRANT = """ * Copyright (c) 2020 Example Org. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = """ * 1. Redistributions of source code must retain the above copyright notice, this
 *    list of conditions and the following disclaimer.
"""
BSD_BINARY = """ * 2. Redistributions in binary form must reproduce the above copyright notice,
 *    this list of conditions and the following disclaimer in the documentation
 *    and/or other materials provided with the distribution.
"""
BSD_ENDORSEMENT = """ * 3. Neither the name of Example Inc. nor the names of its contributors may be
 *    used to endorse or promote products derived from this software without
 *    specific prior written permission.
"""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.
"""
LGPL_NOTICE = """# This library is free software; you can redistribute it and/or modify it under the
# terms of the GNU Lesser General Public License as published by the Free Software Foundation;
# either version 2.1 of the License, or (at your option) any later version.
"""
APACHE_HEADING = """Apache License
Version 2.0, January 2004

TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION
"""
GPL_HEADING = """GNU GENERAL PUBLIC LICENSE
Version 3, 29 June 2007
Everyone is permitted to copy and distribute verbatim copies
of this license document, but changing it is not allowed.
"""
BOOST = """// Distributed under the Boost Software License, Version 1.0. (See accompanying
// file LICENSE_1_0.txt)
"""
GFDL_NOTICE = """Permission is granted to copy, distribute and/or modify this document
under the terms of the GNU Free Documentation License, Version 1.3
or any later version published by the Free Software Foundation; with no Invariant Sections.
"""
ARTISTIC = """The "Artistic License"

Preamble

The intent of this document is to state the conditions under which a Package may be copied, such
that the Copyright Holder maintains some semblance of artistic control over the development of the
package, while giving the users of the package the right to use and distribute the Package in a
more-or-less customary fashion, plus the right to make reasonable modifications.
"""
MPL_1_1_NOTICE = """The contents of this file are subject to the Mozilla Public License
Version 1.1 (the "License"); you may not use this file except in compliance with the License.
Portions created by Example Org are Copyright (C) 2020. All Rights Reserved.
"""
UNKNOWN = "LicenseRef-Unknown", "unknown"

NOTICES = {
    APACHE_HEADING: ("Apache-2.0", "permissive"),
    GPL_HEADING: ("GPL-3.0", "copyleft"),
    "CC0 1.0 Universal": ("CC0-1.0", "public_domain"),
    BSD_GRANT
    + BSD_SOURCE
    + BSD_BINARY
    + BSD_ENDORSEMENT: ("BSD-3-Clause", "permissive"),
    BSD_GRANT + BSD_SOURCE + BSD_BINARY: ("BSD-2-Clause", "permissive"),
    BSD_GRANT + BSD_BINARY + BSD_SOURCE: ("LicenseRef-Unknown", "unknown"),
    BSD_GRANT
    + "More terms.\n" * 9
    + BSD_SOURCE
    + BSD_BINARY: ("LicenseRef-Unknown", "unknown"),
    MIT: ("MIT", "permissive"),
    LGPL_NOTICE: ("LGPL-2.1-or-later", "copyleft"),
    MIT + LGPL_NOTICE: ("LGPL-2.1-or-later MIT", "copyleft"),
    "Released under the MIT License.": ("MIT", "permissive"),
    "a heading\nRELEASED  UNDER THE MIT LICENCE": ("MIT", "permissive"),
    "Licensed under the Apache License, Version 2.0.": ("Apache-2.0", "permissive"),
    "Licensed under CC BY-NC 4.0.": ("CC-BY-NC-4.0", "restricted"),
    "This work is licensed under the GNU General Public License, version 3.": (
        "GPL-3.0",
        "copyleft",
    ),
    "Text is available under the Creative Commons Attribution-ShareAlike License 3.0; more": (
        "CC-BY-SA-3.0",
        "copyleft",
    ),
    "License: AGPLv3+": ("AGPL-3.0-or-later", "copyleft"),
    "This file is hereby placed in the public domain.": (
        "LicenseRef-Public-Domain",
        "public_domain",
    ),
    "/* SPDX-License-Identifier: (MIT OR MPL-2.0) */": ("MIT MPL-2.0", "copyleft"),
    "Licensed under the Example Community Terms.": ("LicenseRef-Unknown", "unknown"),
    MIT.replace("without\nrestriction", "for non-commercial purposes only"): UNKNOWN,
    "Dual licensed under the MIT and GPL licenses.": ("GPL MIT", "copyleft"),
    "Dual licensed under the Example and Sample terms.": UNKNOWN,
    f"This {'very' * 80} long file is released under the MIT License.": (
        "MIT",
        "permissive",
    ),
    BOOST: ("BSL-1.0", "permissive"),
    GFDL_NOTICE: ("GFDL-1.3-or-later", "copyleft"),
    ARTISTIC: ("Artistic-1.0", "copyleft"),
    MPL_1_1_NOTICE: ("MPL-1.1", "copyleft"),
    "No frills\nReleased under the MIT License.": ("MIT", "permissive"),
    "All rights reserved.": ("LicenseRef-All-Rights-Reserved", "proprietary"),
}


@pytest.mark.parametrize("text", NOTICES, ids=range(len(NOTICES)))
def test_notices_are_recognised(text):
    licenses, category, *_ = recognise(f"Some words first.\n{text}\nAnd some after")
    assert (" ".join(licenses), category) == NOTICES[text]
    assert pc.match_substring_regex(text, LICENSE_CUE_PATTERN).as_py()


@pytest.mark.parametrize(
    "text",
    [
        "This file is not licensed under the MIT License.",
        "No part of this is released under the MIT License.",
        "We compared the MIT License with the GPL.",
        "They would not have all rights reserved for the few.",
        "This work is not in the public domain.",
        "This code isn't released under the MIT License.",
        "The library is no longer licensed under the GPL.",
        "Nobody knows whether the photo is in the public domain.",
    ],
)
def test_ignores_mentions_and_negations_regardless_of_line_wrapping(text):
    wrapped = [
        f"{text[:i]}\n# {text[i + 1 :]}" for i, char in enumerate(text) if char == " "
    ]
    for variant in (
        text,
        *wrapped,
        *map(str.upper, wrapped),
        text.replace(" ", "\r\n"),
    ):
        assert recognise(variant) == ([], "none", [], "")


def test_preserves_spdx_or_expressions():
    tag = "<!-- SPDX-License-Identifier: MIT OR GPL-2.0-only -->\n"
    assert recognise(tag)[3] == "MIT OR GPL-2.0-only"
    assert recognise(tag + BOOST)[3] == "BSL-1.0 AND (MIT OR GPL-2.0-only)"


def test_scan_matches_recognise_without_cue_prefilter(spark):
    rng = random.Random(0)
    lines = "\n".join(NOTICES).split("\n")
    starts = rng.choices(range(len(lines)), k=400)
    texts = [
        f"{random_text(rng, 9)}.\n" + "\n".join(lines[i : i + rng.randint(1, 5)])
        for i in starts
    ]
    actual = (
        scan_licenses(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row[-4:] for row in actual] == list(map(recognise, texts))


def test_handles_edge_case_rows_and_notice_at_end_of_long_text(spark):
    long_text = (
        ". ".join(random_text(random.Random(n), 9) for n in range(5_000))
        + ".\n"
        + MIT * 2
    )
    rows = [*make_edge_case_documents(), (1, long_text)]
    result_df = scan_licenses(
        with_clashing_columns(make_documents_df(spark, rows), "Licenses")
    )
    assert_keeps_clashing_columns(result_df)
    actual = result_df.select(
        "licenses", "license_category", "license_sentences"
    ).collect()
    assert actual[:-1] == [([], "none", [])] * len(make_edge_case_documents())
    assert actual[-1] == (["MIT"], "permissive", ["mit_grant", "mit_notice"] * 2)
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


def test_license_scan_job_finds_exactly_the_full_line_notices(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    rows = queries.license_scan(spark, sample_dir).join(docs, "doc_id").collect()
    assert len(rows) == docs.count() and any(row.licenses for row in rows)
    for row in rows:
        expected = {
            NOTICES[line][0] for line in row.text.split("\n") if line in NOTICES
        }
        assert row.licenses == " AND ".join(sorted(expected))
