"""The trie of openings against one built in plain Python from small made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from feedyard.llm import prefix_trie as module
from feedyard.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, name string, depth int"


def conversations() -> list[tuple]:
    """Made-up chats over few different turns, so that many begin alike; some are odd."""
    rng = random.Random(4)
    rows = []
    for conv in range(60):
        rows += [(conv, turn, "user" if turn % 2 else "assistant", rng.choice(["a", "bb", "漢字"])) for turn in range(rng.randrange(1, 7))]
    rows += [(conv, turn, "user", "same") for conv in range(100, 140) for turn in range(3)]
    rows += [(200, turn, "user", "long") for turn in range(37)] + [(201, turn, "user", "long") for turn in range(21)]
    rows += [(300, None, None, None), (300, None, "user", "x"), (300, 1, "user", None), (300, 1, "user", None), (-7, 5, "", "")]
    return [(*row, "n", 1) for row in rows]


def built(rows: list[tuple], more: list[int]) -> set[tuple]:
    chats = defaultdict(list, {i: [] for i in more})
    for conv, turn, role, text, *_ in rows:
        chats[conv].append((turn is not None, turn or 0, role or "", text or ""))
    chats = {conv: [turn[2:] for turn in sorted(turns)] for conv, turns in chats.items()}
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for conv, turns in sorted(chats.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children.update(node[:-1] for node in members if node)
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    ends = lambda node: ",".join(str(c) for c in members[node] if len(chats[c]) == len(node))
    return {(min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node], saved[node],
             hashlib.sha256(ends(node).encode()).hexdigest()) for node, convs in members.items()}


def test_equals_a_trie_built_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(module, "SPAN", 8)
    rows, more = conversations(), [5, 400, 401]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    ids = spark.createDataFrame([(i, "x") for i in more], "conv_id long, role string")
    got = [tuple(r) for r in prefix_trie(turns, ids).collect()]
    assert len(got) == len(set(got))
    assert set(got) == built(rows, more)


def test_without_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
