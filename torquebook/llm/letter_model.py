"""Interpolated modified Kneser-Ney models of four-letter sequences.

Texts are read as 48 kinds of letters, so a whole model is one table of
``48**4`` probabilities. Its size does not depend on the data, which makes it
safe to send to every task, and scoring a text is one table look-up per byte.
"""

from __future__ import annotations

import numpy as np

KINDS = 48
ORDER = 4
CELLS = KINDS**ORDER


def _letter_kinds() -> np.ndarray:
    """Byte value to kind: white space, letters, capitals, digits, punctuation, other scripts by their bytes."""
    kinds = np.full(256, 1, np.int32)  # control characters and rare punctuation
    kinds[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0
    kinds[ord("a") : ord("z") + 1] = np.arange(2, 28)
    kinds[ord("A") : ord("Z") + 1] = np.arange(2, 28)
    kinds[ord("0") : ord("9") + 1] = 28
    for kind, marks in enumerate((".", ",", "!?", "-'", ":;", "@#$%&*"), 29):
        kinds[list(marks.encode())] = kind
    kinds[0x80:0xC0] = 35 + np.arange(64) % 13
    return kinds


LETTER_KINDS = _letter_kinds()


def sequences(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For every byte, the cell of the four letters that end with it; texts start after white space."""
    kinds = LETTER_KINDS[raw]
    cells = kinds.copy()
    for back in range(1, ORDER):
        before = np.zeros(len(raw), np.int32)
        before[back:] = kinds[:-back]
        for k in range(back):  # nothing before the start of a row
            first = offsets[:-1] + k
            before[first[first < offsets[1:]]] = 0
        cells += before * KINDS**back
    return cells


def discounts(*seen: int) -> np.ndarray:
    """What modified Kneser-Ney takes off a count of 0, 1, 2, and 3 or more; ``seen`` tells how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (max(n, 1) for n in seen)
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.1, 0.1, 0.1], [0, 0.95, 1.95, 2.95])


def _interpolate(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """One order of modified Kneser-Ney: discounted counts plus the freed mass times the lower order."""
    discount = discounts(*(int(np.count_nonzero(counts == k)) for k in (1, 2, 3, 4)))
    out = np.empty(counts.size, np.float32)
    step = max(counts.size // KINDS, KINDS)  # a slice at a time keeps the working memory small
    for start in range(0, counts.size, step):
        grid = counts[start : start + step].reshape(-1, KINDS)
        back = lower[start % lower.size :][:step].reshape(-1, KINDS)
        taken = discount[np.minimum(grid, 3)]
        total = grid.sum(axis=1, keepdims=True)
        mixed = (grid - taken + taken.sum(axis=1, keepdims=True) * back) / np.maximum(total, 1)
        out[start : start + step] = np.where(total > 0, mixed, back).ravel()
    return out


def lower_orders(counts: np.ndarray) -> np.ndarray:
    """Probabilities of a letter after two others, from the number of different letters seen before them."""
    orders = []
    while counts.size > KINDS:
        counts = (counts.reshape(KINDS, -1) > 0).sum(axis=0)
        orders.append(counts)
    probability = np.full(KINDS, 1 / KINDS, np.float32)
    for counts in reversed(orders):
        probability = _interpolate(counts, probability)
    return probability


def probabilities(counts: np.ndarray) -> np.ndarray:
    """Probability of the last letter of every four-letter sequence, given the first three."""
    return _interpolate(counts, lower_orders(counts))
