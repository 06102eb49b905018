"""Personal-data masking and row filtering as column expressions.

The reader's group set is resolved once (see ``operators.privacy``) and passed
in as plain Python values, so Catalyst folds each mask to either the column
itself or a literal.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text shown in place of a personal value to readers outside engineering.
MASK = "***MASKED***"

# Group that sees personal values unmasked.
UNMASKED_GROUP = "ingenieria"

# Groups whose readers see user rows at all.
ROW_READER_GROUPS = ("ingenieria", "riesgo")


def mask_pii(c: str | Column, groups: Iterable[str]) -> Column:
    """The value for the engineering group, the mask for anyone else (NULL too)."""
    col = F.col(c) if isinstance(c, str) else c
    if UNMASKED_GROUP in set(groups):
        return col
    return F.lit(MASK)


def sees_user_rows(groups: Iterable[str]) -> bool:
    """Row filter on users: engineering and risk readers see all rows, others none."""
    return bool(set(groups) & set(ROW_READER_GROUPS))
