"""Removing passages that an earlier document has, by distributed suffix sorting.

To find equal strings of ``length`` bytes it is enough to sort, side by side, the
suffixes that can share one. Each string of that length is filed under the smallest hash
of the short substrings in it, its anchor; equal strings have equal anchors.

1. Documents are bundled, and each bundle reports its anchors. Those that occur in one
   document alone lead to no repeat and are dropped.
2. Each bundle sends the passages around the other anchors, every distinct one once, to
   the part of the cluster that the anchor belongs to. There, the suffixes of all
   passages are sorted by the difference-cover algorithm; equal beginnings are then
   neighbours, and the first document that has each is known.
3. The answers go back to the bundles, which cut the passages out.

A phrase that occurs in ever new contexts gathers many different passages under one
anchor. The strings under such a crowded anchor are filed one by one under a hash of all
their bytes instead: equal strings still meet, and no part has to take the whole crowd.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterbook.llm.common import partitions_for, ranges, stored, texts
from counterbook.llm.suffix_array import suffix_array

GRAM = 16
_SLICE = 1 << 15  # places hashed at a time, so that they stay in the processor's cache
_SHARES = 8  # sorts that a part of the cluster does one after the other for each set of messages


def _pack(*arrays: np.ndarray) -> bytes:
    sizes = np.array([len(a.view(np.uint8)) for a in arrays], np.int64)
    return zstandard.ZstdCompressor(level=1).compress(b"".join([sizes.tobytes(), *[a.tobytes() for a in arrays]]))


def _unpack(blob: bytes, *kinds: type) -> list[np.ndarray]:
    raw = zstandard.ZstdDecompressor().decompress(blob)
    at, out = 8 * len(kinds), []
    for size, kind in zip(np.frombuffer(raw, np.int64, len(kinds)).tolist(), kinds):
        out.append(np.frombuffer(raw, kind, size // np.dtype(kind).itemsize, at))
        at += size
    return out


def _words(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each place on as one integer."""
    return np.lib.stride_tricks.as_strided(data.view(np.uint8)[:8].view(np.uint64), (max(0, len(data) - 7),), (1,))


def anchors(data: np.ndarray, length: int) -> np.ndarray:
    """For each substring of ``length`` bytes the smallest hash of the substrings of GRAM
    bytes in it."""
    n, width = len(data) - length + 1, length - GRAM + 1
    out = np.empty(max(0, n), np.uint64)
    for at in range(0, n, _SLICE):
        words = _words(data[at:at + _SLICE + length - 1]).copy()
        h = words[:-8] * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(32)
        h += words[8:]
        h *= np.uint64(0xC2B2AE3D27D4EB4F)
        h ^= h >> np.uint64(29)
        h *= np.uint64(0x165667B19E3779F9)
        span = 1
        while 2 * span <= width:
            h = np.minimum(h[:-span], h[span:])
            span *= 2
        if span < width:
            h = np.minimum(h[:span - width], h[width - span:])
        out[at:at + len(h)] = h
    return out


def _whole(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A hash of all ``length`` bytes from each place on."""
    words, h = _words(data), np.zeros(len(at), np.uint64)
    for i in [*range(0, length - 8, 8), length - 8]:
        h = (h ^ words[at + i]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(32)
    return h


class Bundle:
    """Documents laid end to end, with the anchor of each string that lies in one of them."""

    def __init__(self, blob: bytes, length: int):
        self.length = length
        self.ids, sizes, self.data = _unpack(blob, np.int64, np.int64, np.uint8)
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        anchor = anchors(self.data, length)
        counts = np.maximum(0, sizes - length + 1)
        places = ranges(self.starts, counts)
        anchor, self.doc = anchor[places], np.repeat(np.arange(len(sizes)), counts)
        # Runs of strings with the same anchor in the same document.
        new = np.flatnonzero((np.diff(anchor, prepend=0) != 0) | (np.diff(self.doc, prepend=-1) != 0))
        if len(anchor) and (not len(new) or new[0]):
            new = np.concatenate([[0], new])
        self.anchor, self.doc, self.at = anchor[new], self.doc[new], places[new]
        self.count = np.diff(np.append(new, len(places)))

    def reported(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct anchors; 1 for each, or 2 if several documents of the bundle have it;
        and how many passages of usual size lie under it."""
        order = np.lexsort((self.doc, self.anchor))
        a, d = self.anchor[order], self.doc[order]
        first = np.flatnonzero(np.diff(a, prepend=a[:1] + np.uint64(1)) != 0)
        several = np.maximum.reduceat(d, first) != np.minimum.reduceat(d, first) if len(first) else first > 0
        load = -(-self.count[order] // (self.length - GRAM + 1))
        return a[first], (1 + several).astype(np.uint8), np.add.reduceat(load, first) if len(first) else load

    def passages(self, repeated: np.ndarray, crowded: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, dict[tuple[int, bytes], int], np.ndarray]:
        """Runs under repeated anchors, cut into single strings where the anchor is crowded:
        the place, number of strings, document and passage number of each, the distinct
        passages with what they are filed under, and the least document id that has each."""
        runs = np.flatnonzero(np.isin(self.anchor, repeated))
        single = np.isin(self.anchor[runs], crowded)
        pieces = np.where(single, self.count[runs], 1)
        at, doc, key = ranges(self.at[runs], pieces), np.repeat(self.doc[runs], pieces), np.repeat(self.anchor[runs], pieces)
        count, single = np.repeat(np.where(single, 1, self.count[runs]), pieces), np.repeat(single, pieces)
        if single.any():
            key[single] = _whole(self.data, at[single], self.length)
        raw, found = self.data.tobytes(), {}
        which = np.fromiter((found.setdefault((a, raw[s:s + n]), len(found)) for a, s, n in zip(
            key.tolist(), at.tolist(), (count + self.length - 1).tolist())), np.int64, len(at))
        owner = np.full(len(found), np.iinfo(np.int64).max)
        np.minimum.at(owner, which, self.ids[doc])
        return at, count, doc, which, found, owner


def _among(some: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of ``some`` are in ``known``, which is sorted and may be much longer."""
    if not len(known):
        return np.zeros(len(some), bool)
    return known[np.minimum(np.searchsorted(known, some), len(known) - 1)] == some


def _part(anchor: np.ndarray, parts: int) -> np.ndarray:
    return ((anchor * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(parts)).astype(np.int64)


def first_owners(passages: list[bytes], owners: np.ndarray, length: int) -> np.ndarray:
    """For each string of ``length`` bytes in each passage, one passage after the other, the
    least owner of an equal one."""
    sizes = np.fromiter(map(len, passages), np.int64, len(passages)) + 1
    data = np.frombuffer(b"\0".join([*passages, b"\0" * 8]), np.uint8)
    text = data[:sizes.sum()].astype(np.int32) + 2
    text[np.cumsum(sizes) - 1] = 1
    counts = sizes - length
    places = ranges(np.cumsum(sizes) - sizes, counts)
    owner = np.zeros(len(text), np.int64)
    owner[places] = np.repeat(owners, counts)
    wanted = np.zeros(len(text), bool)
    wanted[places] = True
    order = suffix_array(text, length)
    order = order[wanted[order]]
    words = _words(data)
    a, b = order[:-1], order[1:]
    same = np.arange(len(a))
    for i in [*range(0, length - 8, 8), length - 8]:
        same = same[words[a[same] + i] == words[b[same] + i]]
    new = np.ones(len(order), bool)
    new[same + 1] = False
    first = np.flatnonzero(new)
    least = np.empty(len(text), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(owner[order], first), np.diff(np.append(first, len(order))))
    return least[places]


def settled(passages: list[bytes], keys: np.ndarray, owners: np.ndarray, length: int, share_bytes: int) -> np.ndarray:
    """What ``first_owners`` finds in distinct passages, of which only those with the same key
    can share a string. They are sorted in shares of about ``share_bytes``; a passage that is
    alone under its key has nothing to be sorted with."""
    counts = np.fromiter(map(len, passages), np.int64, len(passages)) - length + 1
    begin = np.cumsum(counts) - counts
    first = np.repeat(owners, counts)
    _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    met = np.flatnonzero(times[which] > 1)
    shares = partitions_for(int((counts[met] + length).sum()), share_bytes)
    order = met[np.argsort(which[met] % shares, kind="stable")]
    for some in np.split(order, np.searchsorted(which[order] % shares, np.arange(1, shares))):
        if len(some):
            first[ranges(begin[some], counts[some])] = first_owners([passages[i] for i in some.tolist()], owners[some], length)
    return first


def without_repeats(docs: DataFrame, length: int = 50, bundle_bytes: int = 4 << 20, part_bytes: int = 1 << 20,
                    as_text: bool = False) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes (24 or more) which also
    starts in a document with a smaller ``doc_id``.

    Returns for every row ``doc_id``, ``n_bytes``, ``kept`` (what is left, as bytes) and
    ``spans`` (``start`` and ``size`` of each cut). Strings are judged on the input, and
    never reach over the end of a document. With ``as_text`` ``kept`` is a string, without
    the remains of characters that a cut has split. A null text is empty; a null id counts as
    smaller than any other; rows with equal ids cut nothing from each other."""
    null_id = np.iinfo(np.int64).min

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        ids, held, size = [], [], 0

        def packed() -> pa.RecordBatch:
            blob = _pack(np.array(ids, np.int64), np.array([len(t) for t in held], np.int64), np.frombuffer(b"".join(held), np.uint8))
            return pa.RecordBatch.from_pydict({"bundle": [number], "documents": [blob]})

        for batch in batches:
            for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids.append(null_id if key is None else key)
                held.append(text.encode(errors="replace"))
                size += len(held[-1])
                if size >= bundle_bytes:
                    yield packed()
                    ids, held, size, number = [], [], 0, number + 1
        if ids:
            yield packed()

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            found = Bundle(row["documents"], length).reported()
            yield from _messages(row["bundle"], _part(found[0], report_parts), lambda at: _pack(*[a[at] for a in found]), report_parts)

    def repeats(part: pd.DataFrame) -> pd.DataFrame:
        each = [_unpack(blob, np.uint64, np.uint8, np.int64) for blob in part["blob"]]
        every = np.sort(np.concatenate([np.repeat(a, times) for a, times, _ in each]))
        repeated = np.unique(every[1:][every[1:] == every[:-1]])
        total, mine = np.zeros(len(repeated), np.int64), []
        for a, _, load in each:
            known = _among(a, repeated)
            mine.append((a[known], load[known]))
            total[np.searchsorted(repeated, a[known])] += load[known]
        crowded = repeated[total * 2 * length > part_bytes]
        blobs, sizes = [], []
        for a, load in mine:
            many = _among(a, crowded)
            blobs.append(_pack(a, a[many]))
            sizes.append(len(a) * (length + 20) + int(load[many].sum()) * (length - GRAM + 1) * length)
        return pd.DataFrame({"bundle": part["bundle"], "blob": blobs, "size": sizes})

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            *_, found, owner = Bundle(row["documents"], length).passages(*_repeated(row["repeated"]))
            keys = list(found)
            key = np.array([k[0] for k in keys], np.uint64)
            part, short = _part(key, parts), key.astype(np.uint32)

            def message(at: np.ndarray) -> bytes:
                some = [keys[i][1] for i in at.tolist()]
                return _pack(short[at], owner[at], np.array([len(p) for p in some], np.int64), np.frombuffer(b"".join(some), np.uint8))
            yield from _messages(row["bundle"], part, message, parts)

    def settle(part: pd.DataFrame) -> pd.DataFrame:
        known: dict[bytes, int] = {}
        each, keys, owners = [], [], []
        for blob in part["blob"]:
            key, owner, sizes, data = _unpack(blob, np.uint32, np.int64, np.int64, np.uint8)
            raw, ends = data.tobytes(), np.cumsum(sizes)
            each.append(np.array([known.setdefault(raw[e - n:e], len(known)) for e, n in zip(ends.tolist(), sizes.tolist())], np.int64))
            keys.append(key)
            owners.append(owner)
        every, least, key = np.concatenate(each), np.full(len(known), np.iinfo(np.int64).max), np.empty(len(known), np.uint32)
        np.minimum.at(least, every, np.concatenate(owners))
        key[every] = np.concatenate(keys)
        first = settled(list(known), key, least, length, part_bytes)
        counts = np.fromiter(map(len, known), np.int64, len(known)) - length + 1
        begin = np.cumsum(counts) - counts
        return pd.DataFrame({"bundle": part["bundle"], "part": part["part"], "blob": [_pack(first[ranges(begin[i], counts[i])]) for i in each]})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            yield from _cut(Bundle(row["documents"], length), _repeated(row["repeated"]), row["answers"] or [], parts, as_text)

    bundles = stored(texts(docs).mapInArrow(bundle, "bundle bigint, documents binary"), "bundles")
    size = bundles.agg(F.sum(F.length("documents"))).first()[0] or 0
    report_parts = partitions_for(2 * size, 16 << 20)
    reports = bundles.mapInArrow(report, "bundle bigint, part bigint, blob binary")
    repeated = stored(reports.groupBy("part").applyInPandas(repeats, "bundle bigint, blob binary, size bigint").where("size > 0"), "anchors")
    parts = partitions_for(repeated.agg(F.sum("size")).first()[0] or 0, _SHARES * part_bytes)
    told = bundles.join(repeated.groupBy("bundle").agg(F.collect_list("blob").alias("repeated")), "bundle", "left")
    sent = told.where("repeated is not null").mapInArrow(send, "bundle bigint, part bigint, blob binary")
    answers = stored(sent.groupBy("part").applyInPandas(settle, "bundle bigint, part bigint, blob binary"), "passages")
    answered = told.join(answers.groupBy("bundle").agg(F.collect_list(F.struct("part", "blob")).alias("answers")), "bundle", "left")
    kind = "string" if as_text else "binary"
    return answered.mapInArrow(cut, f"doc_id bigint, n_bytes bigint, kept {kind}, spans array<struct<start:bigint,size:bigint>>")


def _repeated(blobs: list[bytes] | None) -> tuple[np.ndarray, np.ndarray]:
    """A bundle's repeated anchors, and the crowded ones among them."""
    each = [_unpack(b, np.uint64, np.uint64) for b in blobs or []]
    return tuple(np.concatenate([np.zeros(0, np.uint64), *[e[i] for e in each]]) for i in (0, 1))


def _messages(bundle: int, part: np.ndarray, message, parts: int) -> Iterator[pa.RecordBatch]:
    """One message for each part that the bundle has something for, many to a batch."""
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    wanted = np.flatnonzero(np.diff(cuts)).tolist()
    for i in range(0, len(wanted), 1000):
        some = wanted[i:i + 1000]
        yield pa.RecordBatch.from_pydict({"bundle": [bundle] * len(some), "part": some, "blob": [message(order[cuts[p]:cuts[p + 1]]) for p in some]})


def _cut(bundle: Bundle, repeated: tuple[np.ndarray, np.ndarray], answers: list[dict], parts: int, as_text: bool) -> Iterator[pa.RecordBatch]:
    change = np.zeros(len(bundle.data) + 1, np.int32)
    if answers:
        at, n, doc, which, found, _ = bundle.passages(*repeated)
        keys = list(found)
        part = _part(np.array([k[0] for k in keys], np.uint64), parts)
        counts = np.array([len(k[1]) for k in keys], np.int64) - bundle.length + 1
        begin = np.cumsum(counts) - counts
        least = np.empty(counts.sum(), np.int64)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(parts + 1))
        for answer in answers:
            mine = order[cuts[answer["part"]]:cuts[answer["part"] + 1]]
            least[ranges(begin[mine], counts[mine])] = _unpack(answer["blob"], np.int64)[0]
        places = ranges(at, n)
        gone = places[least[ranges(begin[which], n)] < np.repeat(bundle.ids[doc], n)]
        change[gone] += 1
        change[gone + bundle.length] -= 1
    removed = np.cumsum(change)[:-1] > 0
    raw, out = bundle.data, []
    for key, start, end in zip(bundle.ids.tolist(), bundle.starts.tolist(), bundle.ends.tolist()):
        mask = removed[start:end]
        edge = np.flatnonzero(np.diff(mask.astype(np.int8), prepend=0, append=0))
        spans = [{"start": a, "size": b - a} for a, b in edge.reshape(-1, 2).tolist()]
        kept = raw[start:end][~mask].tobytes()
        out.append({"doc_id": None if key == np.iinfo(np.int64).min else key, "n_bytes": end - start,
                    "kept": kept.decode(errors="ignore") if as_text else kept, "spans": spans})
    kinds = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("kept", pa.string() if as_text else pa.binary()),
                       ("spans", pa.list_(pa.struct([("start", pa.int64()), ("size", pa.int64())])))])
    for i in range(0, len(out), 1000):
        yield pa.RecordBatch.from_pylist(out[i:i + 1000], kinds)
