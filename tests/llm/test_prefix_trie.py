"""The prefix trie against one that is built turn by turn; all turns are made up."""

import hashlib
import random

import pytest

from ordermart.llm import prefix_trie as trie_module
from ordermart.llm.prefix_trie import numbered_turns, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations):
    """Rows of all nodes from {conv_id: [(role, text), ...]}."""
    members = {}
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(i)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def leaves_and_saved(node):
        below = [leaves_and_saved(c) for c in children.get(node, [])]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return sum(b[0] for b in below) or 1, own + sum(b[1] for b in below)

    rows = []
    for node, who in members.items():
        ends = ",".join(map(str, sorted(i for i in who if len(conversations[i]) == len(node))))
        rows.append((min(who), len(node), min(members[node[:-1]]) if node else None, len(who), len(children.get(node, [])),
                     *leaves_and_saved(node), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def nodes(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("block", [12, 1])
def test_equals_plain_trie(spark, monkeypatch, block):
    monkeypatch.setattr(trie_module, "BLOCK", block)
    rng = random.Random(4)
    conversations = {i: [(rng.choice("ab"), rng.choice(["", "x", "long"])) for _ in range(rng.randrange(7))] for i in rng.sample(range(-50, 400), 150)}
    hot = [("user", "hi"), ("assistant", "hello \U0001f600")]
    conversations |= {i: hot for i in range(1000, 1090)} | {2000: hot * 40, 2001: [*hot * 30, ("user", "end")]}
    rows = [(i, None if k == 0 else k, *turn, "?") for i, turns in conversations.items() for k, turn in enumerate(turns)]
    rng.shuffle(rows)
    turns = numbered_turns(spark.createDataFrame(rows, SCHEMA))
    assert nodes(prefix_trie(turns, spark.createDataFrame([(i,) for i in conversations], "conv_id long"))) == plain_trie(conversations)
    assert nodes(prefix_trie(turns)) == plain_trie({i: t for i, t in conversations.items() if t})


def test_odd_rows(spark):
    rows = [(1, 2, "user", "b", ""), (1, None, None, None, ""), (1, None, "user", None, ""), (None, 1, "user", "x", ""), (2, 1, "", "", ""), (2, 2, "", "", ""), (2, 2, "", "", "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    both = [("", ""), ("user", "")]
    both.sort(key=lambda t: hashlib.sha256(f"{len(t[0])}:{t[0]}{t[1]}".encode()).digest())
    assert nodes(prefix_trie(numbered_turns(frame))) == plain_trie({1: [*both, ("user", "b")], 2: [("", "")] * 3})
    assert nodes(prefix_trie(numbered_turns(frame.limit(0)))) == []
    alone = spark.createDataFrame([(5,), (4,), (None,)], "conv_id long")
    assert nodes(prefix_trie(numbered_turns(frame.limit(0)), alone)) == plain_trie({4: [], 5: []})
