"""The tree of shared beginnings against one built turn by turn in plain Python.

All conversations are made up for the test.
"""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from skidex.llm.conversation_trie import prefix_trie
from skidex.llm.running import with_running

TURNS = "conv_id long, turn long, role string, text string"


def plain(conversations):
    """Expected rows from {conv_id: [(role, text), ...]}."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {node: [n for n in members if len(n) == len(node) + 1 and n[:-1] == node] for node in members}

    def under(node):
        return [node, *[n for child in children[node] for n in under(child)]]

    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                     sum(not children[n] for n in under(node)), sum((len(members[n]) - 1) * len(n[-1][1]) for n in under(node) if n),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up(seed, count, most, words):
    numbers = random.Random(seed)
    return {c: [(numbers.choice("ab"), numbers.choice(words)) for _ in range(numbers.randrange(most))] for c in range(count)}


@pytest.mark.parametrize("conversations", [
    made_up(1, 60, 6, ["", "yes", "äöü"]),
    made_up(2, 30, 40, ["go on"]) | {100: [("a", "go on")] * 45, 101: [("a", "go on")] * 45, 102: [("a", "go on")] * 44},
    {7: []},
    {1: [("a", "x")], 2: [("a", "x"), ("b", "y")], 3: [("ab", "")], 4: [("a", "b")]},
])
def test_equals_tree_built_turn_by_turn(spark, conversations):
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    names = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, TURNS), names).collect()
    assert sorted(map(tuple, found), key=str) == plain(conversations)


def test_odd_turns(spark):
    rows = [(1, None, None, "first"), (1, 5, "a", None), (1, 5, "a", None), (None, 1, "a", "lost"), (2, 1, "", "first"), (2, 2, "a", ""), (2, 2, "a", "")]
    turns = spark.createDataFrame([(*r, 0) for r in rows], TURNS + ", depth int")
    same = [("", "first"), ("a", ""), ("a", "")]
    assert sorted(map(tuple, prefix_trie(turns).collect()), key=str) == plain({1: same, 2: same})
    assert prefix_trie(turns.limit(0)).count() == 0


def test_running_totals_cross_partitions(spark):
    rows = spark.range(3000).select(F.when(F.col("id") < 2500, 4).otherwise(F.col("id") % 7).cast("long").alias("g"), "id",
                                    F.xxhash64("id").alias("x"), (F.col("id") % 10).alias("s"))
    found = with_running(rows, "g", ["id"], "n", sums=("s",), xors=("x",)).collect()
    given = {r["id"]: r for r in rows.collect()}
    totals = {}
    for row in sorted(found, key=lambda r: (r["g"], r["id"])):
        n, s, x = totals.get(row["g"], (0, 0, 0))
        totals[row["g"]] = n + 1, s + given[row["id"]]["s"], x ^ given[row["id"]]["x"]
        assert (row["n"], row["s"], row["x"]) == totals[row["g"]]
    assert len(found) == 3000
