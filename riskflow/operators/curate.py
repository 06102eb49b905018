"""Curated (silver) tables: cleanse, deduplicate, check rules, project.

Each dataset is curated in the same order: pick one survivor per id from the
raw rows (first arrival by default, newest copy as an option), cleanse it,
then drop it if it fails a rule of its dataset. Survivors are chosen on raw
values, and cleansing is a per-row function, so choosing before cleansing
gives the same rows while cleansing only the survivors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskflow.functions.cleanse import (
    clean_amount,
    fill_reversal_reference,
    lower_code,
    parse_mixed_dates,
    trim_spaces,
    upper_code,
)
from riskflow.operators.dedup import keep_one
from riskflow.operators.quality import (
    MERCHANT_RULES,
    TRANSACTION_RULES,
    USER_RULES,
    expect_or_drop,
)

SILVER_TRANSACTION_COLUMNS = [
    "transaction_id", "user_id", "merchant_id", "channel", "transaction_type", "amount",
    "currency", "transaction_date", "status", "reference_id", "_ingestion_date",
]
SILVER_MERCHANT_COLUMNS = [
    "merchant_id", "merchant_name", "category", "country", "affiliation_date", "status",
    "risk_level", "_ingestion_date",
]
SILVER_USER_COLUMNS = [
    "user_id", "full_name", "document_id", "email", "phone", "country", "segment",
    "registration_date", "_ingestion_date",
]

KEYS = {"transactions": "transaction_id", "merchants": "merchant_id", "users": "user_id"}


def cleanse_transactions(df: DataFrame) -> DataFrame:
    """Typed amount and date, normalized codes, placeholder reference on reversals."""
    cleansed = df.withColumns({
        "amount": clean_amount("amount"),
        "transaction_date": parse_mixed_dates("transaction_date"),
        "channel": lower_code("channel"),
        "transaction_type": lower_code("transaction_type"),
        "status": lower_code("status"),
        "currency": upper_code("currency"),
    })
    return cleansed.withColumn(
        "reference_id", fill_reversal_reference("transaction_type", "reference_id"))


def cleanse_merchants(df: DataFrame) -> DataFrame:
    """Lower-cased category, status and risk level; upper-cased country; typed date."""
    return df.withColumns({
        "category": lower_code("category"),
        "country": upper_code("country"),
        "status": lower_code("status"),
        "risk_level": lower_code("risk_level"),
        "affiliation_date": parse_mixed_dates("affiliation_date"),
    })


def cleanse_users(df: DataFrame) -> DataFrame:
    """Trimmed name, lower-cased email and segment, typed registration date."""
    return df.withColumns({
        "full_name": trim_spaces("full_name"),
        "email": lower_code("email"),
        "segment": lower_code("segment"),
        "registration_date": parse_mixed_dates("registration_date"),
    })


CLEANSERS = {
    "transactions": cleanse_transactions,
    "merchants": cleanse_merchants,
    "users": cleanse_users,
}
RULES = {
    "transactions": TRANSACTION_RULES,
    "merchants": MERCHANT_RULES,
    "users": USER_RULES,
}
COLUMNS = {
    "transactions": SILVER_TRANSACTION_COLUMNS,
    "merchants": SILVER_MERCHANT_COLUMNS,
    "users": SILVER_USER_COLUMNS,
}


def survivors(raw: DataFrame, dataset: str, newest: bool = False) -> DataFrame:
    """One raw row per id of ``dataset`` (NULL ids form one group)."""
    return keep_one(raw, KEYS[dataset], newest=newest)


def deduplicated(raw: DataFrame, dataset: str, newest: bool = False) -> DataFrame:
    """Survivors, cleansed, with every column still present (before the rules)."""
    return CLEANSERS[dataset](survivors(raw, dataset, newest))


def curate(raw: DataFrame, dataset: str, newest: bool = False) -> DataFrame:
    """The curated table of ``dataset`` from its raw landed or bronze rows."""
    kept = expect_or_drop(deduplicated(raw, dataset, newest), RULES[dataset])
    return kept.select(*COLUMNS[dataset])


def silver_transactions(raw: DataFrame, newest: bool = False) -> DataFrame:
    return curate(raw, "transactions", newest)


def silver_merchants(raw: DataFrame, newest: bool = False) -> DataFrame:
    return curate(raw, "merchants", newest)


def silver_users(raw: DataFrame, newest: bool = False) -> DataFrame:
    return curate(raw, "users", newest)
