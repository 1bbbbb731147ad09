"""Packing loses nothing and wastes little; token files give back what was written."""

import os
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from counterbook.llm.packing import best_fit, pack, token_pieces
from counterbook.llm.token_files import read_file, read_tokens, write_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made-up texts with odd spaces, scripts and marks; one is longer than a sequence.
TEXTS = [None, "", " ", "It's  2  o'clock.", "é ́x <|endoftext|> a<|startoftext|>b", "漢字 かな", "İI\u0307 E\u0301 ΑΣ Σ <|ENDOFTEXT|> IT'S", "one two " * 6000, "a\nb\tc  d",
         "It's  2  o'clock."] + [f"word{i} and {'more ' * (i * 37 % 900)}" for i in range(120)]


@pytest.fixture
def docs(spark):
    rows = [(i * 7 - 50, t, "x", i) for i, t in enumerate(TEXTS)] + [(None, "no id", "x", 1), (6, "same id again", "x", 1)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, size string, start int")


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(PATH)
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in [*TEXTS, "no id", "same id again"]]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("items_each", [40_000, 20])
def test_pack(docs, expected, items_each):
    rows = pack(token_pieces(docs, PATH), items_each=items_each).collect()
    want = sorted(crc(ids[i:i + 4096]) for ids in expected for i in range(0, len(ids), 4096))
    assert sorted(r.ids_crc32 for r in rows) == want
    sequences = {}
    for r in rows:
        assert r.start == 4096 * r.piece
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 4096
    fewest = -(-sum(map(len, expected)) // 4096)
    assert len(sequences) <= fewest + 1 + (items_each == 20)


def test_pack_keeps_ids(spark):
    ids = [(1 << 62) + 1, None, (1 << 62) + 3, 7, 7, None]
    docs = spark.createDataFrame([(i, "text") for i in ids], "doc_id bigint, text string")
    assert sorted((r.doc_id for r in pack(token_pieces(docs, PATH)).collect()), key=str) == sorted(ids, key=str)


def test_best_fit_takes_the_fullest_bin():
    assert best_fit(np.array([6, 5, 4, 3, 2]), 10).tolist() == [0, 1, 0, 1, 1]


def test_files(spark, docs, expected):
    manifest = write_tokens(docs, PATH)
    order = sorted(range(len(expected)), key=lambda i: [i * 7 - 50, *[None] * 0][0] if i < len(TEXTS) else (-1e9 if i == len(TEXTS) else 6))
    got = read_tokens(manifest).orderBy("start").collect()
    assert sorted(r.ids for r in got) == sorted(expected)
    assert [r.doc_id for r in got if r.doc_id not in (None, 6)] == [i * 7 - 50 for i in order if i < len(TEXTS) and i * 7 - 50 != 6]
    at = 0
    for r in got:
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(r.ids), crc(r.ids))
        at += r.n_tokens
    assert [r.ids for r in read_tokens(manifest, {-50, 13}).orderBy("doc_id").collect()] == [expected[0], expected[9]]


def test_damage_is_noticed_and_plain_tools_can_read(docs):
    path = write_tokens(docs, PATH).first().path.removeprefix("file:")
    whole = b"".join(ids for _, _, ids in read_file(path))
    with open(path, "rb") as f:
        assert zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read() == whole
    with open(path, "r+b") as f:
        f.seek(12)
        f.write(b"\xff\xff\xff")
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(read_file(path))


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert pack(token_pieces(none, PATH)).count() == 0
    assert read_tokens(write_tokens(none, PATH)).count() == 0
