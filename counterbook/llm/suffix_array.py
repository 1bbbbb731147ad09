"""Suffix arrays by the difference-cover algorithm, in numpy."""

from __future__ import annotations

import numpy as np


def _joined(*columns: np.ndarray) -> np.ndarray:
    """Integers that are ordered as the rows of the columns are."""
    out = columns[0].astype(np.int64)
    for column in columns[1:]:
        size = int(column.max(initial=0)) + 1
        if (int(out.max(initial=0)) + 1) * size >= 1 << 63:
            out = np.unique(out, return_inverse=True)[1]
        out = out * size + column
    return out


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Starts of all suffixes of ``text`` (integers from 1 on) in ascending order. Those that
    begin with the same ``depth`` integers, if it is given, may come in any order."""
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    small = np.int32 if n < 1 << 30 else np.int64  # half the memory to look ranks up in
    t = np.concatenate([text.astype(small), np.zeros(3, small)])
    # The cover: all places but every third. If n % 3 == 1 an empty suffix joins them, so
    # that those of the first kind end in a smaller triple than any other.
    zeros, ones, twos = (n + 2) // 3, (n + 1) // 3, n // 3
    first = ones + (n % 3 == 1)

    def every_third(values: np.ndarray, *runs: tuple[int, int]) -> np.ndarray:
        return np.concatenate([values[start::3][:count] for start, count in runs])

    triples = _joined(*[every_third(t, (1 + i, first), (2 + i, twos)) for i in range(3)])
    order = np.argsort(triples)
    names = np.empty(len(order), small)
    names[order] = np.cumsum(np.diff(triples[order], prepend=-1) != 0)
    if names.max() < len(names) and (depth is None or depth > 3):
        order = suffix_array(names, depth and -(-depth // 3))
    names[order] = np.arange(1, len(order) + 1)
    rank = np.zeros(n + 3, small)
    rank[1::3][:first], rank[2::3][:twos] = names[:first], names[first:]
    kinds = order[order < ones], order[order >= first] - first
    covered = np.where(order < first, 3 * order + 1, 3 * (order - first) + 2)
    covered = covered[covered < n]

    rest = np.argsort(_joined(every_third(t, (0, zeros)), every_third(rank, (1, zeros))))
    # How many covered suffixes come before each of the rest: both kinds are compared by
    # the characters up to a place where both suffixes go on in the cover.
    before = np.arange(zeros)
    for kind, count in ((1, ones), (2, twos)):
        keys = _joined(*[every_third(t, (kind + i, count), (i, zeros)) for i in range(kind)],
                       every_third(rank, (2 * kind, count), (kind, zeros)))
        # Where suffixes may come in any order, keys can fall; the places must still rise.
        before += np.maximum.accumulate(np.searchsorted(keys[:count][kinds[kind - 1]], keys[count:][rest]))
    out = np.full(n, -1)
    out[before] = 3 * rest
    out[out < 0] = covered
    return out
