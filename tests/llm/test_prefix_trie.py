"""The conversation trie against a trie built node by node; all turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from tessera.llm import prefix_trie


def trie_rows(convs):
    """All nodes of the trie over ``convs`` (id -> turns), from their definitions."""
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    rows = []
    for path, inside in members.items():
        leaves = saved = 0
        below = [path]
        while below:
            node = below.pop()
            leaves += not children[node]
            saved += (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
            below += children[node]
        ends = ",".join(str(c) for c in sorted(c for c in inside if len(convs[c]) == len(path)))
        rows.append((min(inside), len(path), min(members[path[:-1]]) if path else None, len(inside),
                     len(children[path]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up_conversations():
    generator = random.Random(1)
    common = [("user", "a b"), ("assistant", "c")] * 35
    convs = {}
    for conv_id in range(-40, 260):
        turns = common[:generator.choice([1, 2, 3, 5, 32, 33, 64, 70])]
        if generator.random() < 0.6:
            turns[generator.randrange(len(turns))] = ("user", generator.choice(["x", " y\tz ", ""]))
        convs[conv_id] = turns
    return convs


@pytest.mark.parametrize("range_rows", [1 << 16, 40, 7])
def test_trie_of_any_number_of_ranges(spark, monkeypatch, range_rows):
    monkeypatch.setattr(prefix_trie, "RANGE_ROWS", range_rows)
    convs = made_up_conversations()
    turns = spark.createDataFrame([(c, i, *turn, 1) for c, turns in convs.items() for i, turn in enumerate(turns)],
                                  "id bigint, turn int, role string, text string, words int")
    sequences = prefix_trie.turn_sequences(turns, conv_id="id")
    convs |= {1000: [], 1001: []}  # conversations without turns are members of the root
    silent = sequences.limit(2).selectExpr("1000 + row_number() over (order by conv_id) - 1", "slice(turns, 1, 0)")
    assert sorted(map(tuple, prefix_trie.conversation_trie(sequences.union(silent)).collect()), key=str) == trie_rows(convs)


def test_odd_turns(spark):
    rows = [(1, 2, "user", "last"), (1, None, None, None), (1, 0, "user", "hi"), (1, 0, "user", "hi"),
            (2, None, "", ""), (2, 5, "user", "hi"), (None, 0, "user", "hi")]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    hi = ("user", "hi")
    convs = {1: [("", ""), hi, hi, ("user", "last")], 2: [("", ""), hi]}
    assert sorted(map(tuple, prefix_trie.prefix_trie(frame).collect()), key=str) == trie_rows(convs)
    assert prefix_trie.prefix_trie(frame.limit(0)).count() == 0
