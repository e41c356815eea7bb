"""Licence sentences and the rules they meet."""

from __future__ import annotations

import re

import pytest

from pitchside.llm.licences import HINTS, RULES, SENTENCES, find_licences


def test_every_licence_is_found_by_its_sentences(spark):
    texts = ["\n\n".join(f"{k}. {SENTENCES[s]}" for k, s in enumerate(rule)) for _, rule in RULES]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.licences for r in find_licences(docs).collect()}
    assert got == {k: [name] for k, (name, _) in enumerate(RULES)}
    assert all(re.search(HINTS, s) for s in SENTENCES.values())


def test_wrapped_repeated_and_missing_sentences(spark):
    grant = SENTENCES["mit-grant"].replace("person obtaining", "person\n * obtaining").upper()
    texts = [
        f"Copyright (c) Me\n\n{grant}\n\n{SENTENCES['mit-notice']}",
        SENTENCES["mit-notice"] + " " + SENTENCES["mit-grant"],
        "a | row\nReleased under the MIT License.\nmore. Licensed under CC BY-NC 4.0. Released under the MIT License.",
        "A permission was licensed.", "", None,
    ]
    docs = spark.createDataFrame([(None, t, "x") for t in texts], "doc_id long, text string, sentences string")
    got = [(r.sentences, r.licences) for r in find_licences(docs).collect()]
    assert got[0] == (["mit-grant", "mit-notice"], ["MIT"])
    assert got[1] == (["mit-notice", "mit-grant"], [])
    assert got[2] == (["mit-named", "cc-by-nc-named", "mit-named"], ["MIT", "CC-BY-NC-4.0"])
    assert got[3:] == [([], [])] * 3


def test_reserved_rights_alone_and_before_a_licence(spark):
    bsd = " ".join(SENTENCES[s] for s in ("bsd-grant", "bsd-source", "bsd-binary"))
    texts = [
        "Some text.\n\nCopyright (c) Me. All rights reserved.", f"Copyright (c) Me\nAll rights reserved.\n\n{bsd}",
        "Released under the MIT License. More text. All rights\nreserved.", "A table was reserved.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.licences for r in find_licences(docs).collect()}
    reserved = "LicenseRef-all-rights-reserved"
    assert got == {0: [reserved], 1: ["BSD-2-Clause"], 2: ["MIT", reserved], 3: []}


LGPL = """This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version."""


@pytest.mark.parametrize(
    "text, licences",
    [
        ("// SPDX-License-Identifier: MIT\n#include <a.h>", ["MIT"]),
        ("# SPDX-License-Identifier: GPL-2.0-or-later\n\nimport os", ["GPL-2.0-or-later"]),
        ("MIT License\n\nCopyright (c) 2020 A. Writer", ["MIT"]),
        ("Some words. Licensed under the Apache License 2.0.", ["Apache-2.0"]),
        ("This project is licensed under the terms of the BSD 3-Clause License.", ["BSD-3-Clause"]),
        ("Released under MPL-2.0.", ["MPL-2.0"]),
        (LGPL, ["LGPL-2.1-or-later"]),
        (LGPL.replace("Lesser", "Affero").replace("; either", ", either").replace("2.1", "3"), ["AGPL-3.0-or-later"]),
        ("He studied at MIT. MIT. A driving license was all they had.", []),
        ("The MIT License is short, and many people like it.", []),
    ],
)
def test_tags_titles_and_notices(spark, text, licences):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert find_licences(docs).first()["licences"] == licences
