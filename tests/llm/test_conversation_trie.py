"""The trie of made-up conversations against one built node by node in Python."""

from __future__ import annotations

import hashlib
import random

from siteledger.llm import conversation_trie
from siteledger.llm.runs import trie_digests


def expected(conversations):
    nodes = {}
    for conv, turns in conversations:
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(conv)
    out = []
    for node, members in nodes.items():
        below = [n for n in nodes if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in nodes)]
        saved = sum((len(nodes[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(c for c, turns in conversations if tuple(turns) == node))
        parent = min(nodes[node[:-1]]) if node else None
        children = sum(len(n) == len(node) + 1 for n in below)
        out.append((min(members), len(node), parent, len(members), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def test_every_figure_matches_a_plain_trie(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "LISTED", 3)
    rng = random.Random(8)
    said = [("user", "hi"), ("assistant", "é"), ("user", ""), ("", "hi"), ("user", "1:x")]
    conversations = [(n * 7 % 101, [rng.choice(said[: 2 + d % 4]) for d in range(rng.choice([0, 1, 2, 3, 6]))]) for n in range(100)]
    conversations += [(n, said[:2]) for n in range(1000, 1040)]
    table = spark.createDataFrame(conversations, "conv_id long, turns array<struct<role:string,text:string>>")
    assert sorted(map(tuple, trie_digests(table).collect()), key=str) == expected(conversations)


def test_turns_are_put_in_order_and_odd_rows_have_a_place(spark):
    rows = [(1, 2, "assistant", None), (1, None, None, "first"), (1, 1, "user", "b"), (1, 1, "user", "a"), (None, 1, "user", "x"), (2, 1, "user", "b")]
    rows = [(*r, "extra") for r in rows]
    turns = conversation_trie.gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string"))
    got = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in turns.collect()}
    assert got[1] == [("", "first"), ("user", "a"), ("user", "b"), ("assistant", "")]
    found = trie_digests(turns).collect()
    assert {(r["conv_id"], r["depth"], r["n_convs"]) for r in found} == {(1, 0, 2), (1, 1, 1), (1, 2, 1), (1, 3, 1), (1, 4, 1), (2, 1, 1)}
    assert trie_digests(turns.limit(0)).collect() == []
