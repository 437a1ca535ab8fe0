"""The trie of conversation prefixes, against building it in memory. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from chatlake.llm import prefix_trie


def plain(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    leaves, saved, nodes = {}, {}, []
    for prefix in sorted(members, key=len, reverse=True):
        found = members[prefix]
        leaves[prefix] = sum(leaves[c] for c in children[prefix]) or 1
        saved[prefix] = sum(saved[c] for c in children[prefix]) + (len(found) - 1) * (len(prefix[-1][1]) if prefix else 0)
        ends = ",".join(str(c) for c in sorted(found) if len(conversations[c]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        nodes.append((min(found), len(prefix), parent, len(found), len(children[prefix]), leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(nodes, key=repr)


@pytest.mark.parametrize("cells, block", [(prefix_trie.SKETCH_CELLS, 4096), (64, 2)])
def test_nodes_equal_a_trie_in_memory(spark, monkeypatch, cells, block):
    """A full sketch proves little and small blocks cut every conversation; neither changes the result."""
    monkeypatch.setattr(prefix_trie, "SKETCH_CELLS", cells)
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", block)
    chance = random.Random(cells)
    conversations = {c: [(chance.choice("ua"), chance.choice(["", "hi", "é😂"])) for _ in range(chance.choice([1, 2, 3, 9]))] for c in range(-3, 120)}
    conversations |= {c: conversations[0] + [("u", "more")] for c in range(200, 240)}
    rows = [(c, i if i else None, role or None, text or None, 7) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "u", "lost", 7)], "conv_id long, turn long, role string, text string, depth long")
    turnless = spark.createDataFrame([(500,), (501,), (None,)], "conv_id long")
    got = prefix_trie.prefix_trie(turns, turnless).collect()
    assert sorted(map(tuple, got), key=repr) == plain(conversations | {500: [], 501: []})


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(turns).collect() == []
