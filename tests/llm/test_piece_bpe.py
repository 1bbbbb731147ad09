"""The encoder gives the ids of the sentencepiece library, and decoding undoes it."""

import os
import random

import pytest
import sentencepiece

from counterbook.llm.piece_bpe import PieceModel, decode_pieces, encode_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made-up texts: spaces in odd places, scripts outside the vocabulary, control characters.
ODD = ["", " ", "   ", "a", " a", "a ", "  a  b  ", "a\n\n b\t", "▁a ▁b", "漢字とかな交じり文", "😀😀 x😀", "é́ ß ﬁ ™", "　", "x\x00y",
       "aaaaaaaaaaaaaaaaaaaaaaaaaa", "<s> </s> <unk> <0x41>", "1234567890,.;:!?()[]{}", "thisisonelongwordwithoutanyspaces" * 50]


@pytest.fixture(scope="module")
def models():
    return PieceModel(MODEL), sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_odd_texts(models):
    own, library = models
    for text in ODD:
        assert own.encode(text) == library.encode(text), text[:40]
        assert own.decode(own.encode(text)) == library.decode(library.encode(text)), text[:40]


def test_random_texts(models):
    own, library = models
    rng = random.Random(5)
    alphabets = ["ab ", "the randition ", "abcdefghijklmnopqrstuvwxyz     ", "eéèêaàuù çœ", "\n\t  .,;-_=+#*", "他是我 的中國"]
    for _ in range(3000):
        text = "".join(rng.choices(rng.choice(alphabets), k=rng.randint(1, 60)))
        assert own.encode(text) == library.encode(text), repr(text)


def test_tables_with_nulls_and_other_columns(spark, models):
    _, library = models
    rows = [(i, t, "x", [1]) for i, t in enumerate([None, *ODD])] + [(None, "no id", "x", [2]), (1, "same id", "x", [3])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, words string, ids array<int>")
    out = sorted((r.doc_id is not None, r.doc_id or 0, r.ids, r.text) for r in decode_pieces(encode_pieces(docs, MODEL), MODEL).collect())
    want = sorted((i is not None, i or 0, ids := library.encode(t or ""), library.decode(ids)) for i, t, *_ in rows)
    assert out == want
    assert encode_pieces(docs.limit(0), MODEL).count() == 0
