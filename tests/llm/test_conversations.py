"""The tree of conversations equals one made by grouping all beginnings."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from counterbook.llm.conversations import conversation_tree, turn_ids
from counterbook.llm.radix_tree import Node, insert

SCHEMA = "conv_id bigint, turn bigint, role string, text string, words int, place string"


def plain(rows, silent=()):
    """``rows``: conversation, turn, role, text; turns of a conversation have different numbers."""
    convs = {c: [] for c in silent} | {r[0]: [] for r in rows if r[0] is not None}
    for c, _, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        if c is not None:
            convs[c].append((role or "", text or ""))
    members = defaultdict(list)
    for c in sorted(convs):
        for d in range(len(convs[c]) + 1):
            members[tuple(convs[c][:d])].append(c)
    found = {}
    for node in sorted(members, key=len, reverse=True):
        kids = [found[k] for k in members if len(k) == len(node) + 1 and k[:-1] == node]
        n, words = len(members[node]), len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        ends = ",".join(str(c) for c in members[node] if len(convs[c]) == len(node))
        found[node] = (members[node][0], len(node), members[node[:-1]][0] if node else None, n, len(kids),
                       sum(k[5] for k in kids) or 1, sum(k[6] for k in kids) + (n - 1) * words, sha256(ends.encode()).hexdigest())
    return sorted(found.values(), key=str)


def check(spark, rows, silent=(), **how):
    turns = turn_ids(spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA))
    ids = spark.createDataFrame([(c,) for c in {*silent, *(r[0] for r in rows)}], "conv_id bigint") if silent else None
    got = conversation_tree(turns, ids, **how).collect()
    assert sorted(map(tuple, got), key=str) == plain(rows, silent)


def made_up_turns(conversations=150, longest=9, seed=1):
    """Invented chat turns: few different ones, so that many conversations start alike."""
    draw = random.Random(seed)
    rows = []
    for c in range(conversations):
        for t in range(draw.randint(1, longest)):
            text = draw.choice(["hello", "hello  there\tyou", "", None, "é è x"]) if draw.random() < 0.3 else "go on"
            rows.append((7 * c - 100, t if t else None, draw.choice(["user", None]) if t % 3 == 2 else "user", text))
    return rows


@pytest.mark.parametrize("how", [{}, {"turns_each": 3, "rows_each": 15}, {"turns_each": 1, "rows_each": 40}])
def test_equals_grouping_all_beginnings(spark, how):
    rows = made_up_turns()
    rows += [(5000 + i, t, "user", "same") for i in range(90) for t in range(4)]  # many copies of one conversation
    rows += [(9000 + i, t, "user", "same") for i in range(3) for t in range(40 + i)]  # long ones, which go on from it
    rows.append((None, 1, "user", "nobody's"))
    check(spark, rows, silent=(3, 1 << 60), **how)


def test_many_different_first_turns(spark):
    check(spark, [(c, 0, "user", str(c)) for c in range(600)] + [(1, 1, "user", "word " * 50_000)])


def test_no_turns(spark):
    assert conversation_tree(turn_ids(spark.createDataFrame([], SCHEMA))).count() == 0
    check(spark, [(4, None, None, None)])


def test_radix_tree_finds_every_key():
    draw = random.Random(5)
    keys = {bytes(draw.choices(range(256 if draw.random() < 0.5 else 3), k=draw.randint(0, 6))) for _ in range(5000)}
    root = Node(b"")
    for key in keys:
        insert(root, key).ends.append(key)
    found, todo = [], [(root, b"")]
    while todo:
        node, before = todo.pop()
        assert all(end == before + node.path for end in node.ends)
        assert node.count == len([*node.children()]) <= node.room
        found += node.ends
        todo += [(kid, before + node.path) for kid in node.children()]
    assert sorted(found) == sorted(keys)
