"""Reading stored tables (Parquet) by name below a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = {
    "transactions": "landed_transactions",
    "merchants": "landed_merchants",
    "users": "landed_users",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``<root>/<name>.parquet`` (scan pruned and filtered by Catalyst)."""
    return spark.read.parquet(table_path(root, name))


def read_landed(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """Landed rows of ``transactions``, ``merchants`` or ``users``."""
    return read_table(spark, root, LANDED_TABLES[dataset])
