"""Comparing Spark results with reference rows as multisets."""

from __future__ import annotations

import datetime
import decimal
from collections import Counter


def norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return str(value.normalize())
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def as_bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in rows)


def diff(spark_rows, ref_rows, limit: int = 3) -> str:
    a, b = as_bag(spark_rows), as_bag(ref_rows)
    return (f"only in job: {list((a - b).elements())[:limit]}\n"
            f"only in reference: {list((b - a).elements())[:limit]}")
