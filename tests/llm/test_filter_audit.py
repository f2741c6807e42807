"""The filter audit against filters that really run in every order. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import permutations

from torquebook.llm.filter_audit import audit_filters

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _fails(name: str, doc: tuple, docs: list[tuple]) -> bool:
    text = doc[2] or ""
    found = WORD.findall(text)
    return {
        "A": len(found) < 100,
        "B": 100 * len(set(found)) < 80 * len(found),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": re.search("[#$%&*|]", text) is not None,
        "E": doc[0] is not None and any(d[0] is not None and d[0] < doc[0] and (d[2] or "") == text for d in docs),
    }[name]


def test_report_equals_running_the_filters_in_every_order(spark):
    rng = random.Random(3)
    docs = [(None, "en", "twice"), (None, None, "twice"), (500, "", "twice"), (500, "en", "twice"), (501, "en", None), (502, "en", "")]
    for i in range(90):
        found = [f"w{k}" for k in rng.sample(range(900), rng.choice([20, 99, 100, 180]))]
        found = found if rng.random() < 0.6 else found[: len(found) // 2] * 2
        text = " ".join(found) + rng.choice(["", "", " \n", " 5%", " É"])
        text = text.upper() if rng.random() < 0.2 else text
        docs.append((i, rng.choice(["en", "de", None]), rng.choice(docs)[2] if rng.random() < 0.3 else text))
    docs.append(docs[-1])
    labels = [(i, rng.randint(0, 1), rng.choice([0, 1, None])) for i in range(0, 80, 2)] + [(None, 1, 1)]
    good, toxic = {i for i, q, _ in labels if i is not None and q == 1}, {i for i, _, t in labels if i is not None and t == 1}
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, lang string, text string, good int").repartition(3)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in audit_filters(frame, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()}
    failed = [{f for f in "ABCDE" if _fails(f, d, docs)} for d in docs]
    want = {}
    for part in ("en", "de", ""):
        mine = [(d, f) for d, f in zip(docs, failed, strict=True) if (d[1] or "") == part]
        everywhere = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [(d, f) for d, f in left if name in f]
                left = [(d, f) for d, f in left if name not in f]
                everywhere[name] += len(gone)
                fails = sum(name in f for _, f in mine)
                alone = sum(f == {name} for _, f in mine)
                lost = [sum(d[0] in ids for d, _ in gone) for ids in (good, toxic)]
                want[part, "".join(order), step] = [len(left), len(gone), fails - len(gone), alone, *lost, name]
        for key in want:
            if key[0] == part:
                want[key][-1] = everywhere[want[key][-1]]
    assert got == {key: tuple(values) for key, values in want.items()}


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
