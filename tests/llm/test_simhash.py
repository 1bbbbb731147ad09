"""Fingerprints and their groups equal a plain model that compares all pairs."""

import random

import xxhash

from counterbook.llm.simhash import near_duplicates


def plain_fingerprint(text, k=4):
    low = "".join(c.lower() if c.isascii() else c for c in text)
    for c in "\t\n\x0b\x0c\r":
        low = low.replace(c, " ")
    words = [w for w in low.split(" ") if w]
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows, max_bits=4):
    fps = [plain_fingerprint(t or "") for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in range(len(rows)):
        for j in range(i):
            if (fps[i] ^ fps[j]).bit_count() <= max_bits:
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc), doc)
    return sorted((doc, f"{fps[i]:016x}", least[find(i)]) for i, (doc, _) in enumerate(rows))


def made_up_rows():
    """Random words; copies, copies with one word changed, and texts without words."""
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyzÉé", k=rng.choice([2, 5, 80, 400]))) for _ in range(120)]
    for base in texts[:60]:
        for _ in range(rng.randint(1, 6)):
            words = base.split(" ")
            words[rng.randrange(len(words))] = "Changed"
            texts.append(" ".join(words))
    texts += [None, "", " \n\t", "one", "ONE", "one two", texts[2], texts[2].upper()]
    rng.shuffle(texts)
    return list(zip(rng.sample(range(-50, 5000), len(texts)), texts))


def test_groups_equal_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id bigint, text string, fp string, root int")
    assert sorted(map(tuple, near_duplicates(docs).collect())) == plain_groups(rows)


def test_wide_distance_and_small_tiles(spark, monkeypatch):
    import counterbook.llm.simhash as simhash
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    whole = simhash.linked_fingerprints
    monkeypatch.setattr(simhash, "linked_fingerprints", lambda fps, bits: whole(fps, bits, rows_each=7))
    assert sorted(map(tuple, near_duplicates(docs, max_bits=12).collect())) == plain_groups(rows, 12)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
