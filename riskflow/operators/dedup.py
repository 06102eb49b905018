"""Batch deduplication: one survivor per key, chosen by a total order.

The survivor is the least (or greatest) row under an ordering of columns,
compared left to right with NULL lowest. It is the first row of a window per
key (``row_number() = 1``); for that filter Spark plans a partial group limit
before the shuffle, so a hot key (for instance every row with a NULL id, which
forms one group) is reduced to one row per input partition instead of being
sent whole to one task. The ordering covers every column, so the survivor is
deterministic. Both sorts compare the last digits of the key first: ids mostly
begin alike, and Spark compares whole texts wherever their first eight bytes agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Audit columns that lead the survivor order of landed rows.
ARRIVAL_ORDER = ("_ingestion_date", "source_file")


def survivor_order(df: DataFrame, leading: Sequence[str] = ARRIVAL_ORDER) -> list[str]:
    """Arrival columns first, then every other column in table order."""
    lead = [c for c in leading if c in df.columns]
    return lead + [c for c in df.columns if c not in lead]


def keep_one(df: DataFrame, key: str | list[str], order: Sequence[str] | None = None,
             newest: bool = False) -> DataFrame:
    """One row per distinct ``key`` value (NULL forms one group).

    ``newest=False`` keeps the least row under ``order`` (first arrival);
    ``newest=True`` keeps the greatest (latest correction). Columns and their
    order are those of ``df``.
    """
    order = list(order) if order is not None else survivor_order(df)
    rest = [c for c in df.columns if c not in order]
    sort = [F.col(c).desc_nulls_last() if newest else F.col(c).asc_nulls_first()
            for c in order + rest]
    keys = [key] if isinstance(key, str) else list(key)
    last_digits = F.right(F.col(keys[0]).cast("string"), F.lit(9)).try_cast("int")
    ranked = df.withColumn("_survivor_rank", F.row_number().over(
        Window.partitionBy(last_digits, *keys).orderBy(*sort)))
    return ranked.filter(F.col("_survivor_rank") == 1).select(*df.columns)


def keep_first(df: DataFrame, key: str, order: Sequence[str] | None = None) -> DataFrame:
    """First arrival per key: least ``_ingestion_date``, then ``source_file``, then values."""
    return keep_one(df, key, order, newest=False)


def keep_latest(df: DataFrame, key: str | list[str], order: Sequence[str] | None = None) -> DataFrame:
    """Newest copy per key: greatest ``_ingestion_date``, then ``source_file``, then values."""
    return keep_one(df, key, order, newest=True)
