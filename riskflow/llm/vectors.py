"""Embedding near-duplicates from collisions on sorted one-dimensional projections.

A projection is the sum of one direction from each of two sets, so few directions
give very many projections. A vector enters those on which it lies furthest out,
where other vectors are rare. Pairs that often fall into each other's window on
the sorted projections are compared exactly. How often is calibrated on random
pairs at the similarity asked for, so it depends on no data.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.llm.shared import components, saved
from riskflow.sources.landed import read_table

SIMILARITY = 0.9
#: Share of pairs at exactly that similarity that have to be compared.
RECALL = 0.98
#: Directions of each set that a vector is placed by, giving 5 * 5 projections a table.
OUTERMOST = 5
#: Half the width of a query's window, in standard deviations of the distance of two such pairs.
WINDOW = 3.0
COLLISIONS = 2
MOST_TABLES = 32


def directions(size: int, table: int, width: int) -> np.ndarray:
    """Two sets of ``width`` random directions for vectors of ``size`` components."""
    return np.random.default_rng([size, table, width]).standard_normal((size, 2 * width)).astype(np.float32)


def places(unit: np.ndarray, table: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each unit vector its projections in one table, and its position on each."""
    score = unit.astype(np.float32) @ directions(unit.shape[1], table, width)
    sides = []
    for side in (score[:, :width], score[:, width:]):
        outer = np.argpartition(-side, OUTERMOST - 1, axis=1)[:, :OUTERMOST]
        sides.append((outer, np.take_along_axis(side, outer, axis=1)))
    (a, at_a), (b, at_b) = sides
    number = (a[:, :, None] * width + b[:, None, :]).reshape(len(unit), -1).astype(np.int64)
    return number + table * width * width, ((at_a[:, :, None] + at_b[:, None, :]) / np.sqrt(2)).reshape(len(unit), -1)


def reach(similarity: float) -> float:
    return WINDOW * np.sqrt(2 - 2 * similarity)


@lru_cache(maxsize=16)
def tables_needed(size: int, width: int, similarity: float) -> int:
    """Fewest tables with which ``RECALL`` of random pairs at ``similarity`` collide ``COLLISIONS`` times."""
    rng = np.random.default_rng(0)
    x, noise = rng.standard_normal((2, 1000, size))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    noise -= (noise * x).sum(axis=1, keepdims=True) * x
    y = similarity * x + np.sqrt(1 - similarity ** 2) * noise / np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
    met = np.zeros(len(x), np.int64)
    for table in range(MOST_TABLES):
        (i, p), (j, q) = places(x, table, width), places(y, table, width)
        met += ((i[:, :, None] == j[:, None, :]) & (np.abs(p[:, :, None] - q[:, None, :]) <= reach(similarity))).sum(axis=(1, 2))
        if (met >= COLLISIONS).mean() >= RECALL:
            return table + 1
    return MOST_TABLES


def projected(distinct: DataFrame, width: int, similarity: float) -> DataFrame:
    """``node``, ``line`` (a projection) and ``position`` for vectors in ``unit``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, lengths = batch["node"].to_numpy(), pa.compute.list_value_length(batch["unit"]).to_numpy()
            for size in np.unique(lengths):
                chosen = lengths == size
                unit = batch["unit"].filter(pa.array(chosen)).flatten().to_numpy().reshape(-1, size)
                for table in range(tables_needed(int(size), width, similarity)):
                    line, position = places(unit, table, width)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(nodes[chosen], line.shape[1])), pa.array(line.ravel()), pa.array(position.ravel().astype(np.float64))],
                        ["node", "line", "position"])

    return distinct.select("node", "unit").mapInArrow(run, "node long, line long, position double")


def similar_pairs(distinct: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs ``a`` < ``b`` of nodes whose ``unit`` vectors have at least that cosine, in double precision.

    The number of projections follows the number of vectors, so a projection
    holds about as many of them at any size.
    """
    width = 2 ** max(3, int(np.ceil(np.log2(max(1, 4 * distinct.count())) / 2)))
    entries = saved(projected(distinct, width, similarity), "projections")
    x, y = entries.alias("x"), entries.alias("y")
    met = x.join(y, (F.col("x.line") == F.col("y.line")) & (F.col("x.node") < F.col("y.node"))
                 & (F.abs(F.col("x.position") - F.col("y.position")) <= float(reach(similarity))))
    pairs = met.groupBy(F.col("x.node").alias("a"), F.col("y.node").alias("b")).count().where(F.col("count") >= COLLISIONS)
    units = distinct.select("node", "unit")
    both = (pairs.join(units.withColumnsRenamed({"node": "a", "unit": "unit_a"}), "a")
            .join(units.withColumnsRenamed({"node": "b", "unit": "unit_b"}), "b"))
    cosine = F.aggregate(F.zip_with("unit_a", "unit_b", lambda p, q: p * q), F.lit(0.0), lambda total, p: total + p)
    return both.where((F.size("unit_a") == F.size("unit_b")) & (cosine >= similarity)).select("a", "b")


def near_duplicate_vectors(embeddings: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Every row's ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Equal vectors are compared once and counted as often as they occur. Vectors
    that are null, empty, zero or hold null or non-finite components, and those of
    different lengths, link with nothing. Rows without an id count as links but
    name no component. Other columns are ignored.
    """
    values = F.transform("embedding", lambda v: v.cast("double"))
    norm = F.sqrt(F.aggregate(values, F.lit(0.0), lambda total, v: total + v * v))
    rows = embeddings.select("vec_id", values.alias("values"), norm.alias("norm"))
    usable = F.coalesce((F.col("norm") > 0) & (F.col("norm") < float("inf")), F.lit(False))
    rows = saved(rows.select("vec_id", F.when(usable, F.xxhash64("values")).alias("node"),
                             F.when(usable, F.transform("values", lambda v: v / F.col("norm"))).alias("unit")), "vectors")
    distinct = saved(rows.where("node is not null").groupBy("node").agg(
        F.first("unit").alias("unit"), F.count("*").alias("copies"), F.min("vec_id").alias("smallest")), "distinct")
    pairs = saved(similar_pairs(distinct, similarity), "pairs")
    copies = distinct.select(F.col("node").alias("b"), F.col("copies").alias("n"))
    linked = pairs.union(pairs.select("b", "a")).join(copies, "b").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    groups = distinct.select("node", "copies", "smallest").join(components(pairs), "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = groups.groupBy("component").agg(F.min("smallest").alias("least"))
    nodes = groups.join(least, "component").join(linked, "node", "left").select(
        "node", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("links"), "least")
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("least"))
    return rows.select("vec_id", "node").join(nodes, "node", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of all stored embeddings, whatever their labels."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
