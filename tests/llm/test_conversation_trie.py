"""Conversation trie against one built turn by turn in plain Python."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from pacecurve.llm.conversation_trie import numbered, prefix_trie


def plain_trie(rows, more=()):
    talks = {i: [] for i in more}
    for i, turn, role, text in rows:
        if i is not None:
            talks.setdefault(i, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {i: [x[2:] for x in sorted(t)] for i, t in talks.items()}
    members = {}
    for i, talk in talks.items():
        for d in range(len(talk) + 1):
            members.setdefault(tuple(talk[:d]), []).append(i)
    out = {}
    for node in sorted(members, key=len, reverse=True):
        ends = ",".join(map(str, sorted(i for i in members[node] if len(talks[i]) == len(node))))
        children = [x for x in out if len(x) == len(node) + 1 and x[:-1] == node]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        out[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children),
                     sum(out[x][5] for x in children) or 1, sum(out[x][6] for x in children) + (len(members[node]) - 1) * words,
                     hashlib.sha256(ends.encode()).hexdigest())
    return sorted(out.values(), key=lambda r: r[:2])


def spark_trie(spark, rows, more=None):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    ids = None if more is None else spark.createDataFrame([(i,) for i in more], "conv_id long")
    return sorted(map(tuple, prefix_trie(turns, ids).collect()), key=lambda r: r[:2])


def test_nodes_equal_a_plain_trie(spark):
    """Made-up chats over few texts, so that beginnings are shared; some have odd turns."""
    draw = random.Random(11)
    texts = ["a b", "A  b\tc", "", None, "é é ü"]
    rows = [(i, draw.choice([None, t, t, t]), draw.choice(["user", "user", None]), draw.choices(texts, [9, 4, 1, 1, 1])[0])
            for i in range(120) for t in range(draw.randrange(1, 12))]
    rows += [r for r in rows if r[0] < 9] + [(None, 1, "user", "a b")]
    assert spark_trie(spark, rows, [3, 500, 501]) == plain_trie(rows, [3, 500, 501])


def test_long_conversation_and_many_copies(spark):
    """Made-up: one chat far longer than the others, and copies that leave it half way."""
    long = [(7, t, "user", f"word {t % 3}") for t in range(150)]
    rows = long + [(i, t, "user", f"word {t % 3}") for i in range(100, 160) for t in range(i - 90)]
    assert spark_trie(spark, rows) == plain_trie(rows)


def test_without_turns_or_conversations(spark):
    assert spark_trie(spark, []) == []
    assert spark_trie(spark, [], [4, 2]) == plain_trie([], [4, 2])


@pytest.mark.parametrize("tasks", [1, 7])
def test_places_run_through_all_tasks(spark, tasks):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    try:
        rows = spark.createDataFrame([(i % 3 if i % 5 else 0, 1000 - i) for i in range(1000)], "k long, v long")
        got = numbered(rows, "k", ["v"], [rows["v"]]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for k in range(3):
        values = sorted((r["place"], r["v"]) for r in got if r["k"] == k)
        assert [p for p, _ in values] == list(range(len(values))) and [v for _, v in values] == sorted(v for _, v in values)
