"""SentencePiece BPE encoding in linear time, and decoding.

Greedy merging gives every text exactly one token sequence, and each prefix of the
text ends in exactly one token. The encoder fills a table with that last token for
every prefix, left to right: an automaton names the vocabulary entries that end at the
position, longest first, and the first one whose pairing with the last token before it
would survive merging is the answer. Reading the table backwards gives the ids.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from counterbook.llm.common import map_batches, ranges, texts
from counterbook.llm.wordtable import WordTable

SPACE = "▁"
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+$")


class PieceModel:
    """Vocabulary and merge order of a SentencePiece BPE model with byte fallback.

    The model must keep the text as it is but for a leading space (identity
    normalization), and no piece may hold a space after another character."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
        plain = [i for i in range(len(self.pieces))
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        if any(SPACE in self.pieces[i].lstrip(SPACE) for i in plain):
            raise ValueError("a piece holds a space after another character, so words can't be encoded on their own")
        self.ids = {self.pieces[i]: i for i in plain}
        self.rank = {self.pieces[i]: -model.get_score(i) for i in plain}
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in range(len(self.pieces)) if model.is_byte(i)}
        self.outputs = [b"" if model.is_control(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(self.pieces)]
        for byte, i in self.byte_ids.items():
            self.outputs[i] = bytes([byte])
        self.output_bytes = np.frombuffer(b"".join(self.outputs), np.uint8)
        self.output_ends = np.cumsum([len(o) for o in self.outputs])

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds every piece that merging can reach, by where it ends."""
        self.fits = lru_cache(1 << 18)(self._fits)
        automaton = ahocorasick.Automaton()
        for piece in self.merges():
            automaton.add_word(piece, piece)
        automaton.make_automaton()
        return automaton

    def merges(self) -> list[str]:
        """Pieces that merging can reach; each remembers the two parts of its last merge."""
        self.parts: dict[str, tuple[str, str] | None] = {}
        for piece in sorted(self.ids, key=lambda p: (len(p) > 1, self.rank[p])):
            if len(piece) == 1:
                self.parts[piece] = None
            else:
                tokens = self.merge(piece)
                if len(tokens) == 1:
                    self.parts[piece] = self._last
        return list(self.parts)

    def merge(self, text: str) -> list[str]:
        """Plain greedy merging of a short text; notes the parts of the last merge."""
        tokens = list(text)
        while len(tokens) > 1:
            best = min(((self.rank.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(tokens, tokens[1:]))))
            if best[0] == np.inf:
                break
            i = best[1]
            self._last = (tokens[i], tokens[i + 1])
            tokens[i:i + 2] = [tokens[i] + tokens[i + 1]]
        return tokens

    def _fits(self, left: str, right: str) -> bool:
        """Whether merging the text of both ends in just these two tokens.

        Walks down the merge trees along the border: the pair falls apart if a token
        across the border would have been merged before the merges that made them."""
        limit = np.inf
        while True:
            if self.rank.get(left + right, np.inf) < limit:
                return False
            a, b = self.parts.get(left), self.parts.get(right)
            if a is None and b is None:
                return True
            made_left = self.rank[left] if a else -1
            made_right = self.rank[right] if b else -1
            # Undo the later merge. Of two equal ones the right one came second, and a
            # merge across the border, being further left, would have come before it.
            if made_left > made_right:
                limit, left = made_left, a[1]
            else:
                limit, right = made_right + 0.5, b[0]

    def encode_word(self, word: str) -> list[int]:
        """Ids of one of the ``words``."""
        if word[0] != SPACE:
            word = SPACE + word
        last: list[str] = ["", *word]  # a character outside the vocabulary stands alone
        matches, done = self.automaton.iter(word), 0
        fits = self.fits
        for end, piece in matches:
            if end >= done:
                begin = end + 1 - len(piece)
                if not begin or fits(last[begin], piece):
                    last[end + 1] = piece
                    done = end + 1
        out, end = [], len(word)
        while end:
            piece = last[end]
            if piece in self.ids:
                out.append(self.ids[piece])
            else:
                out.extend(self.byte_ids[b] for b in reversed(piece.encode()))
            end -= len(piece)
        return out[::-1]

    def words(self, text: str) -> Sequence[str]:
        """The text as the model sees it, cut before each run of spaces; a single space
        before a word is left out."""
        if not text:
            return ()
        if "  " in text or text[0] == " " or text[-1] == " " or SPACE in text:
            return _WORDS.findall(SPACE + text.replace(" ", SPACE))
        return text.split(" ")

    def encode(self, text: str) -> list[int]:
        return [i for w in self.words(text) for i in self.encode_word(w)]

    def decode(self, ids: Sequence[int] | np.ndarray) -> str:
        """Text of the ids; bytes that form no character become U+FFFD."""
        last = np.asarray(ids, np.int64)
        ends = self.output_ends[last]
        sizes = ends - np.where(last, self.output_ends[last - 1], 0)
        return self.output_bytes[ranges(ends - sizes, sizes)].tobytes().decode(errors="replace").removeprefix(" ")


_models: dict[str, tuple[PieceModel, WordTable]] = {}


def piece_model(path: str) -> tuple[PieceModel, WordTable]:
    """The worker's model of a file, with the table of words it has encoded."""
    if path not in _models:
        model = PieceModel(path)
        _models[path] = model, WordTable(lambda words: map(model.encode_word, words), max_bytes=60_000_000)
    return _models[path]


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and the ``ids`` of every whole text; none for a null or empty one."""
    def encode(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        model, table = piece_model(model_path)
        ids, counts = table.ids(map(model.words, batch.column("text").to_pylist()))
        offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["doc_id", "ids"])
    return map_batches(texts(docs), encode, "doc_id bigint, ids array<int>")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add the ``text`` that the ``ids`` of each row stand for."""
    def decode(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        model, _ = piece_model(model_path)
        lists = batch.column("ids")
        flat, ends = lists.flatten().to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
        text = [model.decode(flat[a:b]) for a, b in zip(ends.tolist(), ends[1:].tolist())]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(text, pa.string())], names=[*batch.schema.names, "text"])
    return map_batches(encoded.select("doc_id", "ids"), decode, "doc_id bigint, ids array<int>, text string")
