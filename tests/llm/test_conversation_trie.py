"""The trie against one built turn by turn in a dictionary, on made-up chat turns."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from nightcab.llm import conversation_trie
from nightcab.llm.conversation_trie import build_trie


def brute_force(conversations):
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(o[:-1] == n for o in members if o)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        children = sum(1 for n in members if n and n[:-1] == node)
        out.add((convs[0], len(node), parent, len(convs), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("span", [2, 4096])
def test_trie_equals_brute_force(spark, monkeypatch, span):
    """Small spans and id ranges make long conversations and large nodes pass through several tasks."""
    monkeypatch.setattr(conversation_trie, "_SPAN", span)
    monkeypatch.setattr(conversation_trie, "_IDS", 7 * span)
    rng = random.Random(span)
    words = ["", "yes", "no way", " tell\tme more\n", "é ü　x"]
    conversations = {c: [(rng.choice(["user", "bot", ""]), rng.choice(words)) for _ in range(rng.randint(1, 3))] for c in range(60)}
    conversations |= {c: conversations[c % 3] + [("user", rng.choice(words)) for _ in range(rng.randint(0, 12))] for c in range(60, 120)}
    conversations |= {c: conversations[100] for c in range(200, 260)}
    conversations[300] = [("user", "x")] * 40
    rows = [(c, None if t == 0 and c % 2 else t, r or None, x or None) for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    rows += [(None, 0, "user", "nobody")]
    rng.shuffle(rows)
    conversations |= {400: [], 2: conversations[2]}
    every = spark.createDataFrame([(c,) for c in [*conversations, None, 400]], "conv_id long")
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("depth", F.lit("x")).withColumn("span", F.lit(1))
    got = build_trie(df.repartition(5), every).collect()
    expected = brute_force(conversations)
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_empty_table(spark):
    assert build_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
