"""Recognise software and content licences in documents by their sentences.

Texts are cut into sentences and reduced to plain words, so line breaks, comment
marks, numbering and punctuation make no difference. Each sentence is looked
up in a table of known licence sentences; a notice such as ``licensed under ...``
is identified by the licence that it names. A licence is found when the
identifiers of one of its rules occur in order. A new licence needs only new
entries in the tables.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# Known sentences in plain words: lower case, everything but letters and digits as one space. What stands
# before them in the same sentence, such as a title, a holder's name or a number, does not count.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the rights to use "
    "copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software "
    "is furnished to do so subject to the following conditions",
    "mit-condition": "this permission notice shall be included in all copies or substantial portions of the software",
    "mit-next-paragraph": "this permission notice including the next paragraph shall be included in all copies or substantial portions "
    "of the software",
    "mit-0-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the rights to use "
    "copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software "
    "is furnished to do so",
    "isc-grant": "distribute this software for any purpose with or without fee is hereby granted provided that the above copyright "
    "notice and this permission notice appear in all copies",
    "apache-title": "apache license version 2 0 january 2004",
    "apache-title-address": "apache license version 2 0 january 2004 http www apache org licenses",
    "gpl2-title": "gnu general public license version 2 june 1991",
    "gpl3-title": "gnu general public license version 3 29 june 2007",
    "lgpl21-title": "gnu lesser general public license version 2 1 february 1999",
    "lgpl3-title": "gnu lesser general public license version 3 29 june 2007",
    "agpl3-title": "gnu affero general public license version 3 19 november 2007",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following "
    "disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
    "following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-endorse": "may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-not-endorse": "may not be used to endorse or promote products derived from this software without specific prior written permission",
    "mpl-title": "mozilla public license version 2 0",
    "epl-title": "eclipse public license v 2 0",
    "definitions": "definitions",
    "bsl-title": "boost software license version 1 0 august 17th 2003",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "cc0-title": "cc0 1 0 universal",
    "cc-by-title": "attribution 4 0 international public license",
    "cc-by-sa-title": "attribution sharealike 4 0 international public license",
    "cc-by-nc-title": "attribution noncommercial 4 0 international public license",
    "cc-by-nd-title": "attribution noderivatives 4 0 international public license",
}

# What notices call each licence: names and the versions that must follow them.
GNU = ["gnu {0}general public license", "gnu {0}general public license {1}", "gnu {1}", "{1}"]
NOTICES = {
    "mit-notice": (["mit", "expat"], []),
    "mit-0-notice": (["mit 0", "mit no attribution"], []),
    "isc-notice": (["isc"], []),
    "apache-notice": (["apache", "apache software", "apache public"], ["2", "2 0"]),
    "gpl2-notice": ([n.format("", "gpl") for n in GNU], ["2", "2 0"]),
    "gpl3-notice": ([n.format("", "gpl") for n in GNU], ["3", "3 0"]),
    "lgpl21-notice": ([n.format("lesser ", "lgpl") for n in GNU], ["2 1"]),
    "lgpl3-notice": ([n.format("lesser ", "lgpl") for n in GNU], ["3", "3 0"]),
    "agpl3-notice": ([n.format("affero ", "agpl") for n in GNU], ["3", "3 0"]),
    "bsd3-notice": (["bsd 3 clause", "bsd three clause", "3 clause bsd", "three clause bsd", "new bsd", "revised bsd", "modified bsd"], []),
    "bsd2-notice": (["bsd 2 clause", "bsd two clause", "2 clause bsd", "two clause bsd", "simplified bsd"], []),
    "mpl-notice": (["mozilla public license", "mozilla public license mpl", "mpl"], ["2", "2 0"]),
    "epl-notice": (["eclipse public license", "eclipse public license epl", "epl"], ["2", "2 0"]),
    "bsl-notice": (["boost software license", "boost", "bsl"], ["1", "1 0"]),
    "unlicense-notice": (["unlicense"], []),
    "cc0-notice": (["cc0", "cc0 1 0", "cc0 1 0 universal", "creative commons zero"], []),
    "cc-by-notice": (["cc by", "creative commons attribution"], ["4", "4 0"]),
    "cc-by-sa-notice": (["cc by sa", "creative commons attribution sharealike", "creative commons attribution share alike"], ["4", "4 0"]),
    "cc-by-nc-notice": (["cc by nc", "creative commons attribution noncommercial", "creative commons attribution non commercial"], ["4", "4 0"]),
    "cc-by-nd-notice": (["cc by nd", "creative commons attribution noderivatives", "creative commons attribution no derivatives"], ["4", "4 0"]),
}

# Each licence with the sequences of sentences or notices that prove it.
RULES = {
    "MIT": [("mit-notice",), ("mit-grant", "mit-condition"), ("mit-grant", "mit-next-paragraph")],
    "MIT-0": [("mit-0-notice",), ("mit-0-grant",)],
    "ISC": [("isc-notice",), ("isc-grant",)],
    "Apache-2.0": [("apache-notice",), ("apache-title",), ("apache-title-address",)],
    "GPL-2.0": [("gpl2-notice",), ("gpl2-title",)],
    "GPL-3.0": [("gpl3-notice",), ("gpl3-title",)],
    "LGPL-2.1": [("lgpl21-notice",), ("lgpl21-title",)],
    "LGPL-3.0": [("lgpl3-notice",), ("lgpl3-title",)],
    "AGPL-3.0": [("agpl3-notice",), ("agpl3-title",)],
    "BSD-3-Clause": [("bsd3-notice",), ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"), ("bsd-grant", "bsd-source", "bsd-binary", "bsd-not-endorse")],
    "BSD-2-Clause": [("bsd2-notice",), ("bsd-grant", "bsd-source", "bsd-binary")],
    "MPL-2.0": [("mpl-notice",), ("mpl-title", "definitions")],
    "EPL-2.0": [("epl-notice",), ("epl-title",)],
    "BSL-1.0": [("bsl-notice",), ("bsl-title",)],
    "Unlicense": [("unlicense-notice",), ("unlicense-grant",)],
    "CC0-1.0": [("cc0-notice",), ("cc0-title",)],
    "CC-BY-4.0": [("cc-by-notice",), ("cc-by-title",)],
    "CC-BY-SA-4.0": [("cc-by-sa-notice",), ("cc-by-sa-title",)],
    "CC-BY-NC-4.0": [("cc-by-nc-notice",), ("cc-by-nc-title",)],
    "CC-BY-ND-4.0": [("cc-by-nd-notice",), ("cc-by-nd-title",)],
}
# The text of the second holds that of the first.
INCLUDED = {"BSD-2-Clause": "BSD-3-Clause"}

# A sentence ends at a blank line, which may hold comment marks, or at a stop before a capital letter or a numbered line.
_SENTENCE_END = re.compile(
    r"""\n[^\w\n]*(?=\n)|(?<=[.!?])["')\]]*(?:[ \t]+["'(\[]*(?=[A-Z])|[ \t]*\n[^\w\n]*(?=[A-Z]|[0-9]+[.)]\s))"""
)
_NOT_PLAIN = re.compile(r"[^a-z0-9\0]+")
# The full texts of the GPL and the AGPL speak of combining the program "with a work licensed under" the other one.
_OPENING = re.compile(
    r"(?<!\bnot )(?<!\bnot be )(?<!\bwith a work )\b(?:(?:licen[sc]ed|released|distributed|published|provided|available|offered|shared|modify it|modify) under"
    r"|subject to|spdx license identifier)(?= )"
)
_LINKING = frozenset("the terms and conditions of either both any or at your option later version only license licence licenses licences universal international".split())
_KEY_WORDS = 1


def _called() -> dict[str, str]:
    """Everything that notices call a licence, with the notice's identifier."""
    out = {}
    for notice, (names, versions) in NOTICES.items():
        for name in names:
            for full in {name, name.replace("license", "licence"), *(f"{name} {x}" for x in ("license", "licence") if "license" not in name)}:
                if not versions:
                    out[full] = notice
                for version in versions:
                    published = f"{full} as published by the free software foundation"
                    for number in (version, f"v {version}", f"v{version}", f"version {version}"):
                        out |= {f"{full} {number}": notice, f"{published} {number}": notice, f"{published} either {number}": notice}
                        out |= {f"{full.removesuffix(' license')}{number}": notice} if number.startswith("v") else {}
                    out[f"version {version} of the {full}"] = notice
    return out


CALLED = _called()
_LONGEST = max(len(name.split()) for name in CALLED)
_BY_ENDING: dict[str, list[tuple[str, str]]] = {}
for _name, _words in SENTENCES.items():
    _BY_ENDING.setdefault(" ".join(_words.split()[-_KEY_WORDS:]), []).append((_name, _words))


def _named(words: list[str]) -> Iterator[str]:
    """Notices of the licences that are named one after another from the first word on."""
    at = 0
    while at < len(words):
        for length in range(min(_LONGEST, len(words) - at), 0, -1):
            notice = CALLED.get(" ".join(words[at : at + length]))
            if notice:
                after = words[at + length - 1 : at + length + 1]
                # "Under a MIT grant" names no licence, "under a MIT licence" does.
                if at == 0 or words[at - 1] not in ("a", "an") or any(w.startswith("licen") for w in after):
                    yield notice
                at += length
                break
        else:
            if words[at] not in _LINKING and words[at] not in ("a", "an"):
                return
            at += 1


def known_sentences(text: str) -> list[str]:
    """Identifiers of the known sentences and notices of a text, in order."""
    found = []
    plain = _NOT_PLAIN.sub(" ", _SENTENCE_END.sub("\0", text).lower())
    noticed = _OPENING.search(plain) is not None
    for sentence in plain.split("\0"):
        notices = noticed and [name for opening in _OPENING.finditer(sentence) for name in _named(sentence[opening.end() :].split(None, 60)[:60])]
        if notices:
            found += notices
            continue
        sentence = sentence.rstrip()
        ending = " ".join(sentence.rsplit(" ", _KEY_WORDS)[-_KEY_WORDS:])
        matches = [(len(words), name) for name, words in _BY_ENDING.get(ending, ()) if f" {sentence}".endswith(f" {words}")]
        if matches:
            found.append(max(matches)[1])
    return found


def _holds(sentences: list[str], rule: tuple[str, ...]) -> bool:
    rest = iter(sentences)
    return all(name in rest for name in rule)


def licenses_of(sentences: list[str]) -> list[str]:
    """Licences that a text's sentence identifiers prove, in alphabetical order."""
    if not sentences:
        return []
    proofs = {name: [rule for rule in rules if _holds(sentences, rule)] for name, rules in RULES.items()}
    for part, whole in INCLUDED.items():
        if any(len(rule) > 1 for rule in proofs[whole]):
            proofs[part] = [rule for rule in proofs[part] if len(rule) == 1]
    return sorted(name for name, rules in proofs.items() if rules)


def find_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id, licenses, sentences`` for every row, from its whole text.

    ``licenses`` lists the licences found, in alphabetical order and once each;
    ``sentences`` lists the known sentences and notices in the order of the
    text. Both lists are empty for a null text or one without licence wording. A
    BSD text with the endorsement clause is reported as the three-clause licence
    only. Rows may repeat and ``doc_id`` may be null; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.string())
        for batch in batches:
            found = [known_sentences(text or "") for text in batch.column("text").to_pylist()]
            licenses = pa.array([licenses_of(sentences) for sentences in found], kind)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), licenses, pa.array(found, kind)], ["doc_id", "licenses", "sentences"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, licenses array<string>, sentences array<string>")
