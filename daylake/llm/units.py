"""Byte-level BPE for whole batches, where every distinct stretch of text is encoded only once.

A text is cut before each white-space character that follows a character of another kind, and between an ASCII
letter and ASCII punctuation. No token of the split pattern used by byte-level BPE reaches over such a place,
so the ids of the stretches laid end to end are the ids of the whole text. Most stretches are a space and a
word, and few of them are new to a worker that has read some text already.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd

from daylake.llm.arrays import BLOCK, SPACE, ranges, span_hashes

# Distinct stretches that a worker remembers before it starts afresh; this bounds memory, not results.
REMEMBERED = 1_000_000

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def stretch_starts(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where stretches begin: at every non-empty row's start, before white space after other text, and where
    punctuation follows a letter.

    After characters with a lead byte E1, E2 or E3, and after C2 85 and C2 A0, no cut is made: some of these
    characters are white space too, and a run of white space must stay whole.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    space = SPACE[data]
    cut = np.zeros(len(data), dtype=bool)
    cut[1:] = space[1:] & ~space[:-1]
    at = np.flatnonzero(cut)
    high = at[data[at - 1] >= 0x80]
    two, three = data[np.maximum(high - 2, 0)], data[np.maximum(high - 3, 0)]
    last = data[high - 1]
    cut[high[((two == 0xC2) & ((last == 0x85) | (last == 0xA0))) | ((three >= 0xE1) & (three <= 0xE3))]] = False
    cut[1:] |= _LETTER[data[:-1]] & _MARK[data[1:]]
    cut[edges[:-1][np.diff(edges) > 0]] = True
    return np.flatnonzero(cut)


class StretchEncoder:
    """Encodes batches of texts with a function from a list of texts to a list of id lists.

    ``token_bytes`` holds the length in bytes of each id's token.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], token_bytes: np.ndarray):
        self.encode, self.token_bytes = encode, token_bytes
        self._forget()

    def _forget(self) -> None:
        self.keys = np.full(1, 0xFFFFFFFFFFFFFFFF, np.uint64)
        self.place, self.first, self.count = (np.zeros(1, np.int32) for _ in range(3))
        self.ids = np.zeros(0, np.uint32)

    def __call__(self, data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows end to end, and the n + 1 edges of the rows among them."""
        starts = stretch_starts(data, edges)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(edges), np.int64)
        ends = np.append(starts[1:], len(data))
        code, keys = pd.factorize(span_hashes(data, starts, ends))
        if len(self.keys) > REMEMBERED:
            self._forget()
        at, known = self._find(keys)
        if not known.all():
            first = np.empty(len(keys), np.int64)
            first[code[::-1]] = np.arange(len(code))[::-1]
            where = first[~known]
            self._learn(data, keys[~known], starts[where], ends[where])
            at, _ = self._find(keys)
        unit = self.place[at][code]
        counts = self.count[unit].astype(np.int64)
        ids = self.ids[ranges(self.first[unit], counts)]
        total = np.concatenate(([0], np.cumsum(counts)))
        return ids, total[np.searchsorted(starts, edges)]

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, self.keys[at] == keys

    def _learn(self, data: np.ndarray, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode new stretches. Those between two cuts are joined into long texts and their ids told apart by length."""
        last, lead = data[ends - 1], data[np.maximum(ends - 2, 0)]
        inner = SPACE[data[starts]] & ~SPACE[last] & ((last < 0x80) | ((lead > 0xC2) & (lead < 0xE0)))
        joined = np.flatnonzero(inner)
        alone = np.flatnonzero(~inner)
        sizes = ends - starts
        order = np.concatenate((joined, alone))
        texts = []
        for step in range(0, len(joined), 256):
            part = joined[step:step + 256]
            texts.append(data[ranges(starts[part], sizes[part])].tobytes().decode("utf-8", "replace"))
        texts += [data[starts[i]:ends[i]].tobytes().decode("utf-8", "replace") for i in alone]
        flat = [np.asarray(x, dtype=np.uint32) for x in self.encode(texts)]
        ids = np.concatenate(flat) if flat else np.zeros(0, np.uint32)
        reach = np.concatenate(([0], np.cumsum(self.token_bytes[ids])))
        edge = np.searchsorted(reach, np.concatenate(([0], np.cumsum(sizes[order]))))
        place = np.arange(len(order), dtype=np.int32) + np.int32(len(self.count))
        self.first = np.concatenate((self.first, (edge[:-1] + len(self.ids)).astype(np.int32)))
        self.count = np.concatenate((self.count, np.diff(edge).astype(np.int32)))
        self.ids = np.concatenate((self.ids, ids))
        by = np.argsort(keys[order])
        new = keys[order][by]
        at = np.searchsorted(self.keys, new)
        self.keys, self.place = np.insert(self.keys, at, new), np.insert(self.place, at, place[by])
