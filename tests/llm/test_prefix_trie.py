"""The prefix trie agrees with a plain trie built turn by turn."""

import hashlib

import numpy as np
import pytest

from larkspur.llm import prefix_trie


def _expected(turns, extra=()):
    conversations = {i: [] for i in extra}
    for conv_id, turn, role, text in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        conversations.setdefault(conv_id, []).append((role or "", text or ""))
    members = {}
    for conv_id, path in conversations.items():
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append(conv_id)
    rows = set()
    for prefix, inside in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        children = lambda p: sum(len(q) == len(p) + 1 and q[: len(p)] == p for q in members)
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        ends = ",".join(str(i) for i in sorted(inside) if len(conversations[i]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        leaves = sum(children(p) == 0 for p in below)
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.add((min(inside), len(prefix), parent, len(inside), children(prefix), leaves, saved, digest))
    return rows


@pytest.mark.parametrize("block_turns", [1 << 16, 4])
def test_trie_agrees_with_a_plain_one(spark, monkeypatch, block_turns):
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", block_turns)
    monkeypatch.setattr(prefix_trie, "_IDS_AT_ONCE", 8)
    rng = np.random.default_rng(4)
    # Made-up turns; few different ones, so that conversations share long beginnings.
    turns = [(i, int(t), ["user", None, "bot"][t % 3], ["a b", "c", None][int(rng.integers(3)) if t > 2 else 0]) for i in range(60) for t in range(i % 14)]
    turns += [(i, t, "user", "same words here") for i in range(100, 140) for t in range(3)]
    turns += [(200, None, "user", "first"), (200, 1, "user", "x"), (200, 1, "user", "x"), (200, 1, "bot", "x")]
    df = spark.createDataFrame([(*t, 9) for t in turns], "conv_id long, turn long, role string, text string, depth int")
    extra = spark.createDataFrame([(i,) for i in (0, 5, 14, -3, 999)], "conv_id long")
    rows = prefix_trie.prefix_trie(df, extra).collect()
    expected = _expected(turns, (0, 5, 14, -3, 999))
    assert len(rows) == len(expected)
    assert {tuple(r) for r in rows} == expected


def test_no_turns_and_no_conversations(spark):
    nothing = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(nothing).count() == 0
    only = prefix_trie.prefix_trie(nothing, spark.createDataFrame([(7,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == list(_expected([], (7,)))
