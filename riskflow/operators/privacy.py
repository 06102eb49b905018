"""Access policies on curated users: row filter and masking by reader group.

A reader's groups come from the membership table. That set is bounded by the
number of groups (not by the data), so it is resolved once per query and the
policy becomes literal expressions that Catalyst folds into the projection.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.functions.privacy import mask_pii, sees_user_rows

PERSONAL_COLUMNS = ["full_name", "document_id", "email", "phone"]


def reader_groups(members: DataFrame, principal: str) -> frozenset[str]:
    """Groups whose membership rows name ``principal`` exactly."""
    rows = (members.filter(F.col("principal") == F.lit(principal))
            .select("group_name").distinct().collect())
    return frozenset(r.group_name for r in rows if r.group_name is not None)


def mask_users(users: DataFrame, groups: Iterable[str]) -> DataFrame:
    """user_id and the four personal columns, masked unless the reader is in engineering."""
    groups = set(groups)
    return users.select("user_id", *[mask_pii(c, groups).alias(c) for c in PERSONAL_COLUMNS])


def row_filter_users(users: DataFrame, groups: Iterable[str]) -> DataFrame:
    """Every row for engineering and risk readers, none for anyone else."""
    return users if sees_user_rows(groups) else users.filter(F.lit(False))


def secured_users(users: DataFrame, groups: Iterable[str]) -> DataFrame:
    """Users as a reader sees them: row filter, then masking of personal columns."""
    groups = set(groups)
    visible = row_filter_users(users, groups)
    return visible.select(*[mask_pii(c, groups).alias(c) if c in PERSONAL_COLUMNS else F.col(c)
                            for c in users.columns])
