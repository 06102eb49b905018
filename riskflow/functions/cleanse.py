"""Column expressions that cleanse raw landed text.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Money type of curated amounts: 16 integer digits and 2 decimals.
AMOUNT_TYPE = DecimalType(18, 2)

# Placeholder reference given to reversals that arrive without one.
MISSING_REFERENCE = "SIN_REFERENCIA"

# Country names mapped to two-letter codes, keyed by trimmed lower-cased text.
COUNTRY_CODES = {
    "peru": "PE",
    "perú": "PE",
    "colombia": "CO",
    "mexico": "MX",
    "méxico": "MX",
    "chile": "CL",
    "argentina": "AR",
}

# Allowed values of curated codes.
VALID_CURRENCIES = ["PEN", "USD", "COP", "MXN", "CLP", "ARS"]
VALID_CHANNELS = ["web", "app", "pos"]
VALID_TX_TYPES = ["pago", "reversa", "retiro"]
VALID_STATUS = ["aprobado", "rechazado", "pendiente"]
VALID_COUNTRIES = ["PE", "CO", "MX", "CL", "AR"]

# Accepted date layouts: whole text, two-digit day and month, four-digit year.
DAY_FIRST_PATTERN = r"^\d{2}/\d{2}/\d{4}\z"
YEAR_FIRST_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_amount(c: str | Column) -> Column:
    """Raw amount text to DECIMAL(18,2).

    Every character but ASCII digits and dots is dropped, then the rest is
    read as a decimal rounded half-up to two places. Empty text, more than one
    dot, or more than 16 integer digits gives NULL. Signs, commas and currency
    symbols vanish, so '-20.00' is 20.00 and '12,50' is 1250.00.
    """
    digits = F.regexp_replace(_col(c), r"[^0-9.]", "")
    return digits.try_cast(AMOUNT_TYPE)


def parse_mixed_dates(c: str | Column) -> Column:
    """Raw date text as dd/MM/yyyy (tried first) or yyyy-MM-dd, else NULL.

    The whole text must match one layout and be a real calendar date; nothing
    is trimmed. Day-first texts are turned around, because casts read dates
    much faster than format patterns do.
    """
    raw = _col(c)
    year_first = F.concat_ws("-", F.substring(raw, 7, 4), F.substring(raw, 4, 2), F.substring(raw, 1, 2))
    return F.when(raw.rlike(DAY_FIRST_PATTERN), year_first).when(raw.rlike(YEAR_FIRST_PATTERN), raw).try_cast("date")


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces (tabs and inner spaces stay)."""
    return F.trim(_col(c))


def lower_code(c: str | Column) -> Column:
    """Trim spaces, then lower-case (Unicode-aware)."""
    return F.lower(trim_spaces(c))


def upper_code(c: str | Column) -> Column:
    """Trim spaces, then upper-case (Unicode-aware)."""
    return F.upper(trim_spaces(c))


def fill_reversal_reference(tx_type: str | Column, reference: str | Column) -> Column:
    """A reversal without reference gets the placeholder; others keep theirs.

    ``tx_type`` must already be normalized (trimmed and lower-cased).
    """
    ref = _col(reference)
    return F.when((_col(tx_type) == "reversa") & ref.isNull(),
                  F.lit(MISSING_REFERENCE)).otherwise(ref)


def standardize_country(c: str | Column) -> Column:
    """Country text to a two-letter code; unknown text is trimmed and upper-cased."""
    key = lower_code(c)
    expr = None
    for name, code in COUNTRY_CODES.items():
        expr = (F.when(key == name, F.lit(code)) if expr is None
                else expr.when(key == name, F.lit(code)))
    return expr.otherwise(upper_code(c))
