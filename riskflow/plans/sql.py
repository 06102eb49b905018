"""Shared fragments of the DuckDB reference SQL that tests compare jobs with.

Each job module keeps its own reference statement as a top-level constant;
these helpers only spell out the cleansing rules once, in DuckDB's dialect.
"""

from __future__ import annotations

TX_RAW = ["transaction_id", "user_id", "merchant_id", "channel", "transaction_type", "amount",
          "currency", "transaction_date", "status", "reference_id"]
MERCHANT_RAW = ["merchant_id", "merchant_name", "category", "country", "affiliation_date",
                "status", "risk_level"]
USER_RAW = ["user_id", "full_name", "document_id", "email", "phone", "country", "segment",
            "registration_date"]
AUDIT = ["_ingestion_date", "source_file", "_source_system"]


def amount_sql(c: str) -> str:
    return f"TRY_CAST(regexp_replace({c}, '[^0-9.]', '', 'g') AS DECIMAL(18,2))"


def date_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) "
            f"WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END")


def survivor_sql(table: str, key: str, raw: list[str], newest: bool = False) -> str:
    """One row per key: least (or greatest) arrival, then raw values, NULL lowest."""
    cols = ["_ingestion_date", "source_file"] + raw + ["_source_system"]
    direction = "DESC NULLS LAST" if newest else "ASC NULLS FIRST"
    order = ", ".join(f"{c} {direction}" for c in cols)
    return (f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY {key} ORDER BY {order}) AS _rn FROM {table}) WHERE _rn = 1")


def tx_cleansed_sql(source: str) -> str:
    return f"""SELECT transaction_id, user_id, merchant_id,
       lower(trim(channel)) AS channel,
       lower(trim(transaction_type)) AS transaction_type,
       {amount_sql('amount')} AS amount,
       upper(trim(currency)) AS currency,
       {date_sql('transaction_date')} AS transaction_date,
       lower(trim(status)) AS status,
       CASE WHEN lower(trim(transaction_type)) = 'reversa' AND reference_id IS NULL
            THEN 'SIN_REFERENCIA' ELSE reference_id END AS reference_id,
       _ingestion_date
FROM ({source})"""


def merchant_cleansed_sql(source: str) -> str:
    return f"""SELECT merchant_id, merchant_name,
       lower(trim(category)) AS category,
       upper(trim(country)) AS country,
       {date_sql('affiliation_date')} AS affiliation_date,
       lower(trim(status)) AS status,
       lower(trim(risk_level)) AS risk_level,
       _ingestion_date
FROM ({source})"""


def user_cleansed_sql(source: str) -> str:
    return f"""SELECT user_id, trim(full_name) AS full_name, document_id,
       lower(trim(email)) AS email, phone, country,
       lower(trim(segment)) AS segment,
       {date_sql('registration_date')} AS registration_date,
       _ingestion_date
FROM ({source})"""


TX_RULES_SQL = ("transaction_id IS NOT NULL AND user_id IS NOT NULL AND merchant_id IS NOT NULL "
                "AND coalesce(amount > 0, false) AND transaction_date IS NOT NULL")
MERCHANT_RULES_SQL = "merchant_id IS NOT NULL AND merchant_name IS NOT NULL"
USER_RULES_SQL = "user_id IS NOT NULL AND email IS NOT NULL"


def silver_sql(dataset: str, newest: bool = False) -> str:
    if dataset == "transactions":
        src = survivor_sql("landed_transactions", "transaction_id", TX_RAW, newest)
        return f"SELECT * FROM ({tx_cleansed_sql(src)}) WHERE {TX_RULES_SQL}"
    if dataset == "merchants":
        src = survivor_sql("landed_merchants", "merchant_id", MERCHANT_RAW, newest)
        return f"SELECT * FROM ({merchant_cleansed_sql(src)}) WHERE {MERCHANT_RULES_SQL}"
    src = survivor_sql("landed_users", "user_id", USER_RAW, newest)
    return f"SELECT * FROM ({user_cleansed_sql(src)}) WHERE {USER_RULES_SQL}"
