"""Tests for licence detection on common notice formats. All copyright holders are fictional."""

import textwrap
from itertools import compress, product
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from logloom.llm.license_expressions import resolve_least_restrictive
from logloom.llm.license_rules import FAMILIES, SENTENCE_PATTERNS
from logloom.llm.license_sentences import (
    classify_sentence,
    normalized,
    expand_alternatives,
    split_sentences,
)
from logloom.llm.licenses import scan_licenses, scan_text
from tests.builders import collect_sorted
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    edge_case_documents,
    generate_prose,
    collect_dicts,
)

COPYRIGHT_HEADER = "Copyright (c) 2020 Example Widgets. All rights reserved.\n\n"
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software,
subject to the following conditions: The above copyright notice and this permission notice shall be included
in all copies. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted if:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. Neither the name of the holder may be used to endorse or promote products derived from this software.",
)
GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{} Public License as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version."""
# A licence's title and closing words, surrounding a sample notice like those quoted in full licence texts.
FULL_LICENSE_TEXT = f"""GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\n{"A term. " * 20}{COPYRIGHT_HEADER}
{GNU.format("General", 3)} It is for you to choose that version for the Library."""

LICENSE_NOTICE_CASES = {
    "Released under the MIT License.": (["MIT"], "permissive"),
    "some words\nLicensed under the Apache Licence, Version 2.0.\nmore words": (
        ["Apache-2.0"],
        "permissive",
    ),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "restricted"),
    "Available under a Creative Commons Attribution-ShareAlike licence": (
        ["CC-BY-SA"],
        "copyleft",
    ),
    "Title: notes\nLicense: CC-BY-4.0": (["CC-BY-4.0"], "permissive"),
    "All rights reserved.": (["all-rights-reserved"], "proprietary"),
    COPYRIGHT_HEADER: (["all-rights-reserved"], "proprietary"),
    "// SPDX-License-Identifier: GPL-2.0+": (["GPL-2.0-or-later"], "copyleft"),
    "This file is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    GNU.format("General", 3): (["GPL-3.0-or-later"], "copyleft"),
    GNU.format("Lesser General", 2.1): (["LGPL-2.1-or-later"], "weak_copyleft"),
    MIT: (["MIT"], "permissive"),
    textwrap.indent(textwrap.fill(MIT, 30), " * "): (["MIT"], "permissive"),
    COPYRIGHT_HEADER + "\n".join(BSD): (["BSD-3-Clause"], "permissive"),
    COPYRIGHT_HEADER + "\n".join(BSD[:3]): (["BSD-2-Clause"], "permissive"),
    "\n".join(reversed(BSD)): ([], "unknown"),
    "Released under the MIT License. Released under GPLv3.\n"
    * 2: (["GPL-3.0-only", "MIT"], "copyleft"),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "Licensed under the Apache License, Version 1.1.": ([], "unknown"),
    "Sie kam mit dem Zug. An Apache helicopter was available.": ([], "none"),
    "Tickets are available by 4 or later.": ([], "none"),
    "SPDX-License-Identifier: MIT AND GPL-3.0-only": (
        ["GPL-3.0-only", "MIT"],
        "copyleft",
    ),
    "/* SPDX-License-Identifier: (GPL-2.0 WITH Linux-syscall-note OR MIT) AND MPL-2.0 */\nint gpl;": (
        ["GPL-2.0-only", "MIT", "MPL-2.0"],
        "weak_copyleft",
    ),
    "SPDX-License-Identifier: LicenseRef-Widgets": ([], "unknown"),
    "It is licensed under the MIT License and the GNU General Public License, version 3.": (
        ["GPL-3.0-only", "MIT"],
        "copyleft",
    ),
    "Dual-licensed under GPLv2 or, at your option, the ISC licence.": (
        ["GPL-2.0-only", "ISC"],
        "permissive",
    ),
    "Distributed under version 3 or later of the GNU Affero GPL.": (
        ["AGPL-3.0-or-later"],
        "copyleft",
    ),
    "This library is MIT-licensed.": (["MIT"], "permissive"),
    "This file is governed by the MPL 2.0.": (["MPL-2.0"], "weak_copyleft"),
    "CC\nBY-NC 4.0": (["CC-BY-NC-4.0"], "restricted"),
    "Copyright (c) The Example Trust.\nAll rights reserved.\n\n"
    + "\n".join(BSD): (["BSD-3-Clause"], "permissive"),
    "Copyright (c) Example Corporation. All rights reserved.\nLicensed under the MIT License.": (
        ["MIT"],
        "permissive",
    ),
    f"All rights reserved. {'Other words. ' * 9} Code is released under MIT.": (
        ["MIT", "all-rights-reserved"],
        "proprietary",
    ),
    "This project isn\u2019t licensed under the MIT License.": ([], "unknown"),
    "This file is not subject to the MIT License or the GPL.": ([], "unknown"),
    "Nothing on this site is in the public domain.": ([], "unknown"),
    "It is not released under the GPL but under the MIT License.": (
        ["MIT"],
        "permissive",
    ),
    "It is released under the MIT License, not the GPL.": (["MIT"], "permissive"),
    "If not stated otherwise, texts are available under CC BY-SA 3.0.": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "It has no dependencies and is licensed under the zlib license.": (
        ["Zlib"],
        "permissive",
    ),
    "See https://creativecommons.org/licenses/by-nd/4.0/ or https://www.mit.example": (
        ["CC-BY-ND-4.0"],
        "restricted",
    ),
    '{"name": "widget", "license": "ISC", "private": false}': (["ISC"], "permissive"),
    "Copyright 2020 R&T. All rights reserved. R&T code is governed by a BSD-style license.": (
        ["BSD"],
        "permissive",
    ),
    "The study was published under MIT supervision.": ([], "none"),
    "We compare the MIT License with the GPL.": ([], "unknown"),
    FULL_LICENSE_TEXT: (["LGPL-3.0-only"], "weak_copyleft"),
    "word " * 200_000 + "Released under the MIT License.": (["MIT"], "permissive"),
}


def test_detects_licenses_from_ordered_notice_sentences(spark):
    scanned_df = scan_licenses(documents(spark, LICENSE_NOTICE_CASES)).select(
        "doc_id", "licenses", "license_family"
    )
    assert [row[1:] for row in collect_sorted(scanned_df)] == list(
        LICENSE_NOTICE_CASES.values()
    )


@pytest.mark.parametrize("marker", ["", "# ", " * ", "// ", "-- "])
def test_rewrapped_commented_and_combined_notices_match_per_sentence_classification(
    marker,
):
    rng = Random(marker)
    line_sensitive_tags = ("SPDX", "License:", " * ")
    wrappable_notices = [
        text
        for text in LICENSE_NOTICE_CASES
        if len(text) < 2_000 and not any(tag in text for tag in line_sensitive_tags)
    ]
    for _ in range(150):
        notices = rng.sample(wrappable_notices, rng.randint(1, 3))
        paragraphs = f"\n\n{generate_prose(rng, 120)}\n\n".join(notices).split("\n\n")
        wrapped = (
            textwrap.fill(paragraph, rng.randint(1, 70), break_long_words=False)
            for paragraph in paragraphs
        )
        text = textwrap.indent("\n\n".join(wrapped), marker, lambda _: True)
        result = scan_text(rng.choice([text, text.upper()]))
        families = [LICENSE_NOTICE_CASES[notice][1] for notice in notices]
        assert result.licenses == sorted(
            {name for notice in notices for name in LICENSE_NOTICE_CASES[notice][0]}
        )
        assert result.license_family == max(
            families, key=["none", "unknown", *FAMILIES].index
        )

        sentences = split_sentences(text)
        assert result.sentence_ids == [
            name for sentence in sentences for name in classify_sentence(sentence)
        ]
        clauses = {
            name: expand_alternatives(phrase)
            for name, phrase in SENTENCE_PATTERNS.items()
            if name.startswith(("Mit", "Bsd"))
        }
        normalized_text = "|".join(map(normalized, sentences))
        assert clauses.keys() & result.sentence_ids == {
            name for name in clauses if any(map(normalized_text.count, clauses[name]))
        }


@given(
    st.recursive(
        st.sampled_from("0123"),
        lambda children: st.tuples(st.sampled_from(["and", "or"]), children, children),
    )
)
def test_resolve_least_restrictive_matches_brute_force(tree):
    def to_tokens(node: str | tuple, parent_op: str = "or") -> list[str]:
        if isinstance(node, str):
            return [node]
        tokens = [*to_tokens(node[1], node[0]), node[0], *to_tokens(node[2], node[0])]
        return ["(", *tokens, ")"] if (node[0], parent_op) == ("or", "and") else tokens

    def is_satisfied(node: str | tuple, accepted: list[str]) -> bool:
        if isinstance(node, str):
            return node in accepted
        return {"and": all, "or": any}[node[0]](
            is_satisfied(operand, accepted) for operand in node[1:]
        )

    resolved = resolve_least_restrictive(to_tokens(tree), int)
    subsets = (list(compress("0123", mask)) for mask in product((0, 1), repeat=4))
    assert is_satisfied(tree, resolved) and max(resolved) == min(
        max(subset) for subset in subsets if is_satisfied(tree, subset)
    )


@pytest.mark.parametrize(
    "unit",
    [
        "mit ",
        "licensed under MIT or ",
        "(",
        "Copyright 2020. ",
        "the of ",
        "\n- ",
        "is ",
    ],
)
def test_long_repetitive_texts_are_fully_scanned(unit):
    text = f"Released under the ISC License and {unit * 20_000} GPL x.\nSPDX-License-Identifier: {'(' * 5_000} Zlib"
    assert {"ISC", "Zlib"} <= set(scan_text(text).licenses)


def test_sentence_ids_preserve_text_order(spark):
    [row] = collect_dicts(
        scan_licenses(
            documents(spark, [f"{COPYRIGHT_HEADER}{MIT} Ask us for another licence."])
        )
    )
    assert row["sentence_ids"] == [
        "Copyright",
        "AllRightsReserved",
        "MitPermission",
        "MitNotice",
        "MitAsIs",
        "Unknown",
    ]


def test_edge_case_rows_have_no_license_and_empty_input_returns_no_rows(spark):
    rows = collect_dicts(
        scan_licenses(
            edge_case_documents(spark).selectExpr("*", "1 AS licenses", "2 AS parts")
        )
    )
    assert all(
        (row["licenses"], row["license_family"], row["parts"]) == ([], "none", 2)
        for row in rows
    )
    assert_extra_columns_preserved(rows)
    assert collect_dicts(scan_licenses(documents(spark, []))) == []
