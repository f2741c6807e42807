"""Licences in texts that keep, change or leave out parts of their wording. All texts are made up for the tests."""

from __future__ import annotations

import pytest

from torquebook.llm.licenses import NOTICES, RULES, SENTENCES, find_licenses, known_sentences, licenses_of

BSD = """Copyright 2020 A. Holder
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
ENDORSE = """3. Neither the name of A. Holder nor the names of its contributors may be used to
   endorse or promote products derived from this software without specific prior written permission.
"""


@pytest.mark.parametrize(
    ("text", "licenses"),
    [
        ("Use is subject to MPL 2.0.", ["MPL-2.0"]),
        ("Shared under CC BY 4.0", ["CC-BY-4.0"]),
        ("Released under the MIT-0 licence.", ["MIT-0"]),
        ("It was published under a MIT grant in 1999.", []),
        ("It was published under an MIT licence in 1999.", ["MIT"]),
        ("Available under the Boost Software License 1.0, or the Eclipse Public License, v. 2.0.", ["BSL-1.0", "EPL-2.0"]),
        ("Available under either the Boost Software License 1.0 or the Eclipse Public License, v. 2.0.", ["BSL-1.0", "EPL-2.0"]),
        ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
        ("Licensed under GPLv3 or later", ["GPL-3.0"]),
        ("Licensed under the Apache License", []),
        ("Mozilla Public License Version 2.0\n=====\n\n1. Definitions\n\n1.1. x", ["MPL-2.0"]),
        ("1. Definitions\n\nMozilla Public License Version 2.0", []),
        (BSD, ["BSD-2-Clause"]),
        (BSD + ENDORSE, ["BSD-3-Clause"]),
        ("\n".join(f" * {line}" for line in (BSD + ENDORSE).splitlines()), ["BSD-3-Clause"]),
        (ENDORSE + "\n" + BSD, ["BSD-2-Clause"]),
        (BSD + ENDORSE + "\nParts are licensed under the 2-clause BSD license.", ["BSD-2-Clause", "BSD-3-Clause"]),
    ],
)
def test_licences(text, licenses):
    assert licenses_of(known_sentences(text)) == licenses


def test_every_known_sentence_is_found_and_every_rule_uses_known_ones():
    for name, words in SENTENCES.items():
        assert known_sentences(f"Some text.\n\n{words.capitalize()}.\n\nMore text.") == [name]
    assert {x for rules in RULES.values() for rule in rules for x in rule} == {*SENTENCES, *NOTICES}


def test_rows_without_licences(spark):
    docs = spark.createDataFrame([(None, None, "x"), (1, "", "x"), (1, "", "x"), (2, "word " * 200_000, "x")], "doc_id long, text string, licenses string")
    assert [tuple(r) for r in find_licenses(docs).collect() if r.licenses or r.sentences] == []
    assert find_licenses(docs).count() == 4 and find_licenses(docs.limit(0)).count() == 0
