"""Periodic runs against a search of every period in every text. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from fractions import Fraction

import pytest

from torquebook.llm.periodic_runs import periodic_runs, repeated_window, summarise_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _runs(found: list[str], min_length: int, min_exponent: int) -> list[tuple[int, int, int]]:
    """All ``(start, length, period)``, by comparing the words with themselves shifted by every period."""
    n, out = len(found), {}
    for period in range(1, n // min_exponent + 1):
        start = 0
        for i in range(n - period + 1):
            if i == n - period or found[i] != found[i + period]:
                length = i + period - start
                if length >= max(min_length, min_exponent * period):
                    out.setdefault((start, length), period)
                start = i + 1
    return sorted(((s, n, q) for (s, n), q in out.items()), key=lambda r: (r[0], r[2]))


def _texts() -> list[str | None]:
    rng = random.Random(5)
    out: list[str | None] = [None, "", " \n\t", "one", "x " * 23, "x " * 24, "x\n" * 5000, "a b c d e f g h " * 3, "a b c d e f g h " * 3 + "a b", "é  ü " * 40]
    for _ in range(150):
        found = [rng.choice("abc") for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            unit = [rng.choice("ab") for _ in range(rng.randint(1, 14))]
            tail = (unit * 9)[: rng.randint(1, 9 * len(unit))]
            found += tail + ([] if rng.random() < 0.5 else [rng.choice("abc") for _ in range(rng.randint(0, 4))])
        out.append(rng.choice([" ", "\n", "  "]).join(found))
    return out


@pytest.mark.parametrize(("min_length", "min_exponent"), [(24, 3), (6, 2)])
def test_runs_equal_a_search_of_all_periods(spark, min_length, min_exponent):
    texts = dict(enumerate(_texts()))
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, runs string").repartition(3)
    got = {r.doc_id: r for r in periodic_runs(docs, min_length, min_exponent).collect()}
    some = 0
    for i, text in texts.items():
        found = WORD.findall(text or "")
        runs = _runs(found, min_length, min_exponent)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].n_words == len(found)
        assert got[i].collapsed == " ".join(w for k, w in enumerate(found) if k not in gone)
        some += len(runs)
    assert some > 50


def test_summary_takes_the_run_with_most_periods(spark):
    text = "a b c " * 9 + "stop " + "x y " * 13 + "end"
    rows = [(1, text), (1, text), (None, None)]
    got = sorted(map(tuple, summarise_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)
    runs = _runs(text.split(), 24, 3)
    assert max(runs, key=lambda r: Fraction(r[1], r[2])) == (28, 26, 2)
    listed = hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
    collapsed = hashlib.sha256(b"a b c stop x y end").hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    assert got == [(1, 2, 28, 26, 2, 13000, listed, collapsed)] * 2 + [(None, 0, None, None, None, None, nothing, nothing)]
    assert summarise_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_run_holds_a_repeated_window():
    assert repeated_window(24, 3) == 16
    for length in range(6, 40):
        window = repeated_window(length, 2)
        assert all(max(length, 2 * q) - q >= window for q in range(1, 60))
