"""The conversation trie against a plain one, with bands and shards of few turns."""

import hashlib
import random
from collections import defaultdict

import numpy as np

from streamfold.llm import conversation_trie as trie


def plain_trie(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode())
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    out = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if tuple(conversations[c]) == node)
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node],
                    leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_conversations():
    """Made-up turns: shared openings, copies, a very long dialogue and another that leaves it halfway."""
    rng = random.Random(3)
    roles, texts = ["user", "assistant", ""], ["", "é", "yes", "no no", "a,b"]
    out = {c: [(rng.choice(roles[:2]), rng.choice(texts)) for _ in range(rng.randint(1, 6))] for c in range(-3, 60)}
    long = [(roles[i % 3], texts[i % 5]) for i in range(90)]
    out |= {100: long, 7: long[:40] + [("user", "stop")], 10_000_000_000: long}
    return out | {c: [("system", "same")] * 3 for c in range(200, 260)}


def table(spark, conversations):
    rows = [(c, i or None, role or None, text or None, "x") for c, turns in conversations.items()
            for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, digest string").repartition(5)


def test_trie_equals_a_plain_one(spark, monkeypatch):
    for name, value in (("BAND_TURNS", 4), ("SHARD_TURNS", 50), ("BLOCK_IDS", 7)):
        monkeypatch.setattr(trie, name, value)
    conversations = made_up_conversations()
    turnless = spark.createDataFrame([(-9,), (100,), (None,)], "conv_id long")
    got = trie.conversation_trie(table(spark, conversations), turnless)
    assert sorted(map(tuple, got.collect()), key=str) == plain_trie(conversations | {-9: []})


def test_null_turns_come_first_and_repeated_rows_count(spark):
    rows = [(1, 2, "b", "x"), (1, None, "a", "y"), (1, 2, "b", "x"), (1, 2, None, "z"), (None, 1, "a", "lost")]
    got = trie.number_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert sorted(map(tuple, got.collect())) == [(1, 1, "a", "y"), (1, 2, "", "z"), (1, 3, "b", "x"), (1, 4, "b", "x")]


def test_no_conversations_have_no_nodes(spark):
    assert trie.conversation_trie(table(spark, {})).collect() == []


def test_slots_are_minimal_and_checked():
    digests = np.random.default_rng(1).integers(0, 2 ** 63, (5000, 2), dtype=np.uint64)
    slots = trie.SlotTable(digests[:4000]).slots(digests)
    assert sorted(slots[:4000]) == list(range(4000)) and (slots[4000:] == -1).all()
