"""Suffix arrays by prefix doubling: suffixes in order of their first numbers are put in order of twice as many.

The rest of a suffix, after the numbers that are in order, is a suffix itself,
whose rank is known. Only suffixes that still share their rank with others are sorted again.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def suffix_array(text: Sequence[int]) -> list[int]:
    """Starts of the suffixes of ``text`` in ascending order. Its last number must be smaller than all others."""
    return ordered_suffixes(np.asarray(text, np.int64)).tolist()


def ordered_suffixes(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """``suffix_array`` of an array of numbers from 0 on; with ``depth``, suffixes that agree in so many numbers may stand in any order."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    # As many numbers as fit in 63 bits are compared at once.
    bits = max(int(text.max()).bit_length(), 1)
    known = max(63 // bits, 1)
    padded, keys = np.append(text, np.zeros(known, np.int64)), np.zeros(n, np.int64)
    for i in range(known):
        keys = keys << bits | padded[i:i + n]
    order, rank = np.argsort(keys), np.zeros(n, np.int64)
    slots, at, keys = np.arange(n), order, np.sort(keys)
    while True:
        # A rank is the first place of those that agree so far.
        first = np.append(True, keys[1:] != keys[:-1])
        rank[at] = slots[np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))]
        slots = slots[~(first & np.append(first[1:], True))]
        if not len(slots) or (depth is not None and known >= depth):
            return order
        # No suffix that agrees with another one has ended, since the last number is unique.
        at = order[slots]
        keys = rank[at] * n + rank[at + known]
        by = np.argsort(keys)
        at, keys = at[by], keys[by]
        order[slots] = at
        known *= 2
