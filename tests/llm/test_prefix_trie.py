"""The prefix trie against one built from Python dictionaries."""

import hashlib
from collections import defaultdict

from riskflow.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, x int, depth int"


def trie_of(talks):
    """The expected rows for ``{conv_id: [(role, text), ...]}``."""
    members, below = defaultdict(list), defaultdict(set)
    for conv_id in sorted(talks):
        for depth in range(len(talks[conv_id]) + 1):
            members[tuple(talks[conv_id][:depth])].append(conv_id)
    for prefix in members:
        if prefix:
            below[prefix[:-1]].add(prefix)
    leaves, kept = {}, {}
    for prefix in sorted(members, key=len, reverse=True):
        words = len(prefix[-1][1].split()) if prefix else 0
        leaves[prefix] = sum(leaves[child] for child in below[prefix]) if below[prefix] else 1
        kept[prefix] = (len(members[prefix]) - 1) * words + sum(kept[child] for child in below[prefix])
    ends = {prefix: ",".join(str(k) for k in ids if len(talks[k]) == len(prefix)) for prefix, ids in members.items()}
    return sorted((ids[0], len(prefix), members[prefix[:-1]][0] if prefix else -1, len(ids), len(below[prefix]), leaves[prefix],
                   kept[prefix], hashlib.sha256(ends[prefix].encode()).hexdigest()) for prefix, ids in members.items())


def rows_of(spark, rows, extra=()):
    turns = spark.createDataFrame([(*row, 7, 7) for row in rows], SCHEMA)
    conversations = turns.select("conv_id").union(spark.createDataFrame([(k,) for k in extra], "conv_id long"))
    got = prefix_trie.trie_digest(prefix_trie.turn_marks(turns), conversations).collect()
    return sorted(tuple(-1 if value is None else value for value in row) for row in got)


def test_trie_equals_a_plain_one(spark):
    # Made-up turns: shared starts, one long conversation, repeated rows, nulls and an id range that spans two rows.
    talks = {k: [("user", "hello there"), ("assistant", f"answer {k % 3}"), ("user", "thanks a lot")][:1 + k % 3] for k in range(30)}
    talks |= {40: [("user", f"turn {k} of many") for k in range(70)], 41: [("user", f"turn {k} of many") for k in range(67)] + [("user", "end")]}
    talks |= {10_050: talks[3], 10_051: talks[3], 50: [("", ""), ("", "x"), ("user", "x"), ("user", "x")]}
    rows = [(conv_id, turn, role, text) for conv_id, said in talks.items() for turn, (role, text) in enumerate(said) if conv_id != 50]
    rows += [(50, None, None, None), (50, 4, "user", "x"), (50, 4, "user", "x"), (50, 2, None, "x"), (None, 1, "user", "lost")]
    assert rows_of(spark, rows, extra=[60, 61, 60]) == trie_of(talks | {60: [], 61: []})


def test_tables_without_turns(spark):
    assert rows_of(spark, []) == []
    assert rows_of(spark, [], extra=[5, 2]) == trie_of({5: [], 2: []})


def test_turns_are_numbered_in_order(spark):
    turns = spark.createDataFrame([(1, 5, "b", "y", 0, 0), (1, None, "z", "", 0, 0), (1, 5, "a", "z", 0, 0), (1, 5, "b", "x", 0, 0)], SCHEMA)
    marks = {(r.x, r.y): r.depth for r in prefix_trie.turn_marks(turns).collect()}
    ordered = turns.selectExpr("xxhash64(role, text) x", "xxhash64(1, role, text) y").collect()
    assert [marks[r.x, r.y] for r in ordered] == [4, 1, 2, 3]
