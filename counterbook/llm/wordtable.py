"""Token ids of whole texts through a table of the words seen so far.

Subword tokenizers that never join characters across a space give a text the ids of
its space-separated words, one after the other. Words repeat far more often than
texts, so each worker process encodes a word once and looks it up afterwards.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Sequence
from sys import getsizeof

import numpy as np

from counterbook.llm.common import ranges

_ENTRY = 150  # bytes that a word takes besides its characters: its place in the table, row number and ids


class WordTable(dict):
    """Maps a word (text or bytes) to its row in a growing table of ids.

    ``encode`` turns a list of new words into their id lists. The table starts anew
    once its words take ``max_bytes``, which bounds its memory; results do not depend on
    what it holds.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[Sequence[int]]], max_bytes: int = 100_000_000):
        super().__init__()
        self._encode, self._max_bytes = encode, max_bytes
        self._reset()

    def _reset(self) -> None:
        self.clear()
        self._new: list[str] = []
        self._bytes = 0
        self._ids, self._starts = array("I"), array("q", [0])

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        self._new.append(word)
        self._bytes += getsizeof(word) + _ENTRY
        return row

    def ids(self, texts: Iterable[Iterable[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the number of ids of each text.

        A text is given as its words."""
        if self._bytes > self._max_bytes:
            self._reset()
        rows = [np.fromiter(map(self.__getitem__, words), np.int64) for words in texts]
        for ids in self._encode(self._new) if self._new else ():
            self._ids.extend(ids)
            self._starts.append(len(self._ids))
        self._new = []
        starts = np.frombuffer(self._starts, np.int64)
        lengths = np.diff(starts)
        flat = np.frombuffer(self._ids, np.uint32)
        counts = np.array([lengths[r].sum() for r in rows], np.int64)
        every = np.concatenate(rows) if rows else np.zeros(0, np.int64)
        return flat[ranges(starts[every], lengths[every])], counts


_tables: dict[str, WordTable] = {}


def tokenizer_table(path: str) -> WordTable:
    """The worker's table for a ``tokenizers`` file that lower-cases and drops white space."""
    if path not in _tables:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)

        def encode(words: list[bytes]) -> Iterable[Sequence[int]]:
            for i in range(0, len(words), 10_000):
                batch = [w.decode() for w in words[i:i + 10_000]]
                for e in tokenizer.encode_batch_fast(batch, add_special_tokens=False):
                    yield e.ids

        _tables[path] = WordTable(encode)
    return _tables[path]


# The tokenizer always starts anew between an ASCII letter or digit and a punctuation mark.
_MARK = re.compile(rb"[!-/:-@\[-`{-~](?<=[a-z0-9].)")


def _words(text: str) -> list[bytes]:
    """Parts of a text that the tokenizer encodes on their own. A-Z become a-z, as it would
    make them, and marks part from words, so that fewer different words have to be encoded.
    Texts that may hold special tokens are only cut at spaces, since those know upper case."""
    raw = text.encode(errors="replace")
    return raw.split() if b"<|" in raw else _MARK.sub(rb" \g<0>", raw.lower()).split()


def token_ids(path: str, texts: Sequence[str], end_id: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each text, followed by ``end_id`` if given: one array, and the counts."""
    ids, counts = tokenizer_table(path).ids(map(_words, texts))
    if end_id is None:
        return ids, counts
    return np.insert(ids, np.cumsum(counts), end_id), counts + 1
