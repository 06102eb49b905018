"""Helpers shared by the training-data operators: stored intermediates and components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.session import new_run_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    What follows starts from stored files, so neither a second use nor a lost
    executor repeats the work behind ``df``. Empty tables keep their columns.
    """
    path = f"{new_run_dir(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate tables of one computation, removed as soon as they have been used.

    Shuffle files go once the table that they led to is stored, so that the disk
    holds one step at a time.
    """

    CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folders: dict[str, str] = {}

    def keep(self, df: DataFrame, label: str) -> DataFrame:
        """Store ``df`` under a label that is not in use, and read it back."""
        if label in self.folders:
            raise ValueError(f"{label} is stored already")
        folder, before = new_run_dir(self.spark, label), self.spark.conf.get(self.CLEANUP)
        self.spark.conf.set(self.CLEANUP, "true")
        try:
            df.write.option("compression", "zstd").parquet(f"{folder}/table")
        finally:
            self.spark.conf.set(self.CLEANUP, before)
        self.folders[label] = folder
        return self.spark.read.schema(df.schema).parquet(f"{folder}/table")

    def drop(self, *labels: str) -> None:
        """Remove tables that this object stored."""
        for label in labels:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folders.pop(label), "table")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph: ``node``, ``component`` (its smallest node).

    ``edges`` has two long columns, ``a`` and ``b``; nodes without an edge to
    another node are not returned. Alternates large-star and small-star steps:
    every node's larger neighbours, then its smaller ones, are linked to the
    least of them, until only stars around each smallest node are left. The
    edges never outgrow the input and each step is stored, so a chain of any
    length ends in logarithmically many steps. Joins on hub nodes are
    equi-joins that adaptive execution can split.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = saved(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b")).distinct()
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        links = saved(small.select("a", F.col("m").alias("b"))
                      .union(small.where("b > m").select("b", "m")).distinct(), "links")
