"""Trie of conversations that start with the same turns, built by halving depths.

All sequences of turns are cut at half their depth and the prefixes up to the
cut get names. What lies above the cut and the forests below it are then cut in
the same way, all at once, until every prefix has a name: conversations with
the same start meet in one node without comparing them. Totals of subtrees are
grafted upward along the same cuts. A trie of depth ``d`` takes ``log2(d)``
steps, each a grouping and a join on single turns, so that neither a very long
conversation nor a very common start ends up in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.llm.shared import saved

#: Width of the ranges of ids whose decimal form is joined in one row.
ID_RANGE = 10_000


def turn_marks(turns: DataFrame) -> DataFrame:
    """One narrow row per turn: ``conv_id``, ``depth``, ``n_turns``, ``x``, ``y`` and ``words``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored and rows without ``conv_id`` are left out. ``depth`` counts a
    conversation's turns from 1 in the order of ``turn``, null first; equal ones
    are put in order of role and text. ``x`` and ``y`` are 128 bits that stand for role
    and text, in which null and empty are the same, and ``words`` counts the
    text's words between white space.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"), F.substring(text, 1, 64).alias("opening"),
        F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit(1), role, text).alias("y"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    # Sorted parts of the whole table hold few turns each, also of a conversation with very many.
    order = ["turn", "role", "opening", "x", "y"]
    parts = saved(rows.repartitionByRange("conv_id", *order).withColumn("part", F.spark_partition_id()), "turns")
    sizes = parts.groupBy("conv_id", "part").agg(F.count("*").alias("size"))
    whole = Window.partitionBy("conv_id")
    before = sizes.select("conv_id", "part", F.sum("size").over(whole).alias("n_turns"),
                          (F.sum("size").over(whole.orderBy("part")) - F.col("size")).alias("before"))
    place = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy(*order))
    return parts.withColumn("place", place).join(before, ["conv_id", "part"]).select(
        "conv_id", (F.col("before") + F.col("place")).alias("depth"), "n_turns", "x", "y", "words")


def _union(tables: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, tables)


def _half(level: int) -> Column:
    """Whether a depth lies below (1) or above (0) the cut of its part, for parts of ``2 ** (level + 1)`` turns."""
    return F.shiftright(F.col("depth") - 1, level) % 2


def named_prefixes(marks: DataFrame, longest: int) -> DataFrame:
    """Every prefix of every conversation: ``conv_id``, ``depth``, its name ``x, y``, the name ``above_x, above_y``
    of the prefix without the last turn, and the last turn's ``words``."""
    own = marks.select("conv_id", "depth", "n_turns", "words", F.xxhash64("depth", "x").alias("x"), F.xxhash64("depth", "y").alias("y"))
    names: list[DataFrame] = []
    for level in reversed(range(longest.bit_length())):
        span = 1 << level
        cut = (F.shiftright(F.col("depth") - 1, level) + 1) * span
        last = F.col("depth") == cut
        halves = own.where((_half(level) == 0) & (cut <= F.col("n_turns"))).groupBy("conv_id", cut.alias("cut")).agg(
            F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"), F.max(F.when(last, F.col("x"))).alias("last_x"),
            F.max(F.when(last, F.col("y"))).alias("last_y"), F.max(F.when(last, F.col("words"))).alias("words"))
        if names:
            start = _union(names).select("conv_id", (F.col("depth") + span).alias("cut"), F.col("x").alias("start_x"), F.col("y").alias("start_y"))
            halves = halves.join(start, ["conv_id", "cut"], "left")
        else:
            halves = halves.withColumns({"start_x": F.lit(0), "start_y": F.lit(0)})
        x, y = (F.col(name).bitwiseXOR(F.coalesce(f"start_{name}", F.lit(0))) for name in "xy")
        names.append(saved(halves.select("conv_id", F.col("cut").alias("depth"), x.alias("x"), y.alias("y"), x.bitwiseXOR(F.col("last_x")).alias("above_x"),
                                         y.bitwiseXOR(F.col("last_y")).alias("above_y"), "words"), "prefixes"))
    return _union(names)


def _subtree_totals(nodes: DataFrame, names: DataFrame, deepest: int) -> DataFrame:
    """``leaf`` and ``saved`` of each node but the root, summed over its subtree: ``x``, ``y``, ``n_leaves``, ``saved_tokens``.

    A node's values start at its smallest conversation. At every cut, what lies
    below it adds to the prefix that was cut there, which carries it further up.
    """
    totals = [nodes.where("depth > 0").select("conv_id", "depth", "leaf", "saved")]
    for level in reversed(range((deepest - 1).bit_length())):
        cut = F.shiftright(F.col("depth") - 1, level) * (1 << level)
        below = _union(totals).where(_half(level) == 1)
        totals.append(saved(below.groupBy("conv_id", cut.alias("depth")).agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved")), "totals"))
    return _union(totals).join(names.select("conv_id", "depth", "x", "y"), ["conv_id", "depth"]).groupBy("x", "y").agg(
        F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def prefix_trie(marks: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct prefix of turns, the empty one included.

    ``marks`` holds turns as ``turn_marks`` gives them; ``conversations`` has every
    ``conv_id``, also of conversations without turns. A node's name is ``x, y``.
    ``conv_id`` is the smallest conversation that starts with it,
    ``parent_conv_id`` that of the node above, ``n_convs`` counts those
    conversations, ``n_children`` the nodes right below and ``n_leaves`` the
    childless nodes of its subtree. ``saved_tokens`` is the number of words that need
    not be processed again if the subtree's shared turns are kept. Without
    conversations there are no nodes.
    """
    marks = saved(marks, "marks")
    longest = marks.agg(F.max("n_turns")).first()[0] or 0
    root = conversations.where("conv_id is not null").select("conv_id").distinct().agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"), F.lit(None).cast("long").alias("above_x"), F.lit(None).cast("long").alias("above_y"),
                       F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs", F.lit(0).cast("long").alias("words"))
    nodes, names = root, None
    if longest:
        names = named_prefixes(marks, longest)
        nodes = names.groupBy("x", "y").agg(
            F.min("above_x").alias("above_x"), F.min("above_y").alias("above_y"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"), F.min("words").alias("words")).union(root)
    nodes = saved(nodes, "nodes")
    children = nodes.where("depth > 0").groupBy("above_x", "above_y").agg(F.count("*").alias("n_children"))
    children = children.select(F.col("above_x").alias("x"), F.col("above_y").alias("y"), "n_children")
    nodes = nodes.join(children, ["x", "y"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = saved(nodes.withColumns({"leaf": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("words")}), "nodes")
    totals = nodes.agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    totals = totals.select(F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"), "n_leaves", "saved_tokens")
    if longest:
        totals = _subtree_totals(nodes, names, longest).union(totals)
    parents = nodes.select(F.col("x").alias("above_x"), F.col("y").alias("above_y"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(totals, ["x", "y"]).join(parents, ["above_x", "above_y"], "left").select(
        "x", "y", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")


def endings(marks: DataFrame, conversations: DataFrame) -> DataFrame:
    """The node at which each conversation ends: ``conv_id``, ``x``, ``y``."""
    empty = conversations.where("conv_id is not null").select("conv_id", F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"))
    turns = marks.select("conv_id", F.xxhash64("depth", "x").alias("x"), F.xxhash64("depth", "y").alias("y"))
    return turns.union(empty).groupBy("conv_id").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))


def _list_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, from rows in order of node and ids, holding one row's ids at a time."""
    node, digest = None, None
    for batch in batches:
        done = []
        for x, y, ids in zip(*(batch[name].to_pylist() for name in ("x", "y", "ids"))):
            if (x, y) == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (x, y), hashlib.sha256(ids.encode())
        yield _digest_batch(done)
    if node:
        yield _digest_batch([(*node, digest.hexdigest())])


def _digest_batch(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"x": x, "y": y, "ends_sha256": digest} for x, y, digest in rows],
                                      pa.schema([("x", pa.int64()), ("y", pa.int64()), ("ends_sha256", pa.string())]))


def trie_digest(marks: DataFrame, conversations: DataFrame) -> DataFrame:
    """The trie's nodes, each with a digest of the conversations that end there."""
    ranges = endings(marks, conversations).groupBy("x", "y", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    digests = ranges.repartition("x", "y").sortWithinPartitions("x", "y", "range").mapInArrow(_list_digests, "x long, y long, ends_sha256 string")
    return prefix_trie(marks, conversations).join(digests, ["x", "y"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
