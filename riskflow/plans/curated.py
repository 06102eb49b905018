"""Jobs over landed rows: cleansing reports, quality rules and curated tables.

Each job takes the session and the folder holding the landed tables and
returns a DataFrame; nothing is collected. The ``*_SQL`` constants state the
same results in DuckDB SQL over tables registered under their names; the test
suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.functions import cleanse
from riskflow.operators import audit, curate, dedup, quality, quarantine
from riskflow.plans import sql
from riskflow.sources.landed import read_landed


def _raw(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    return read_landed(spark, root, dataset)


# --- cleansing functions, one row per distinct raw text or per landed row ---------------

def clean_amount(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw amount text and its DECIMAL(18,2) value."""
    raw = _raw(spark, root, "transactions").select(F.col("amount").alias("raw_amount")).distinct()
    return raw.withColumn("amount", cleanse.clean_amount("raw_amount"))


CLEAN_AMOUNT_SQL = f"""
SELECT raw_amount, {sql.amount_sql('raw_amount')} AS amount
FROM (SELECT DISTINCT amount AS raw_amount FROM landed_transactions)"""


def parse_mixed_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw date text of the three sources and its parsed date."""
    texts = (_raw(spark, root, "transactions").select(F.col("transaction_date").alias("raw_date"))
             .unionByName(_raw(spark, root, "merchants").select(F.col("affiliation_date").alias("raw_date")))
             .unionByName(_raw(spark, root, "users").select(F.col("registration_date").alias("raw_date")))
             .distinct())
    return texts.withColumn("parsed", cleanse.parse_mixed_dates("raw_date"))


PARSE_MIXED_DATES_SQL = f"""
SELECT raw_date, {sql.date_sql('raw_date')} AS parsed
FROM (SELECT transaction_date AS raw_date FROM landed_transactions
      UNION SELECT affiliation_date FROM landed_merchants
      UNION SELECT registration_date FROM landed_users)"""


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    """Per landed transaction: trimmed, case-folded channel, type, status and currency."""
    return _raw(spark, root, "transactions").select(
        "transaction_id",
        cleanse.lower_code("channel").alias("channel"),
        cleanse.lower_code("transaction_type").alias("transaction_type"),
        cleanse.lower_code("status").alias("status"),
        cleanse.upper_code("currency").alias("currency"))


NORMALIZE_TEXT_SQL = """
SELECT transaction_id, lower(trim(channel)) AS channel,
       lower(trim(transaction_type)) AS transaction_type, lower(trim(status)) AS status,
       upper(trim(currency)) AS currency
FROM landed_transactions"""


def fill_reversal_reference(spark: SparkSession, root: str) -> DataFrame:
    """Per landed transaction: normalized type and the reference, defaulted on reversals."""
    t = _raw(spark, root, "transactions").withColumn(
        "transaction_type", cleanse.lower_code("transaction_type"))
    return t.select("transaction_id", "transaction_type",
                    cleanse.fill_reversal_reference("transaction_type", "reference_id")
                    .alias("reference_id"))


FILL_REVERSAL_REFERENCE_SQL = """
SELECT transaction_id, lower(trim(transaction_type)) AS transaction_type,
       CASE WHEN lower(trim(transaction_type)) = 'reversa' AND reference_id IS NULL
            THEN 'SIN_REFERENCIA' ELSE reference_id END AS reference_id
FROM landed_transactions"""


def standardize_country(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct country text of merchants and users and its two-letter code."""
    texts = (_raw(spark, root, "merchants").select(F.col("country").alias("raw_country"))
             .unionByName(_raw(spark, root, "users").select(F.col("country").alias("raw_country")))
             .distinct())
    return texts.withColumn("country_code", cleanse.standardize_country("raw_country"))


_COUNTRY_CASE = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in cleanse.COUNTRY_CODES.items())
STANDARDIZE_COUNTRY_SQL = f"""
SELECT raw_country, CASE lower(trim(raw_country)) {_COUNTRY_CASE}
       ELSE upper(trim(raw_country)) END AS country_code
FROM (SELECT country AS raw_country FROM landed_merchants
      UNION SELECT country FROM landed_users)"""


# --- curated tables -------------------------------------------------------------------

def silver_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Curated transactions, first arrival per id."""
    return curate.silver_transactions(_raw(spark, root, "transactions"))


def silver_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Curated merchants, first arrival per id."""
    return curate.silver_merchants(_raw(spark, root, "merchants"))


def silver_users(spark: SparkSession, root: str) -> DataFrame:
    """Curated users, first arrival per id (unmasked; masking applies on read)."""
    return curate.silver_users(_raw(spark, root, "users"))


def silver_transactions_latest(spark: SparkSession, root: str) -> DataFrame:
    """Curated transactions where the newest copy per id wins."""
    return curate.silver_transactions(_raw(spark, root, "transactions"), newest=True)


def silver_merchants_latest(spark: SparkSession, root: str) -> DataFrame:
    """Curated merchants where the newest copy per id wins."""
    return curate.silver_merchants(_raw(spark, root, "merchants"), newest=True)


def silver_users_latest(spark: SparkSession, root: str) -> DataFrame:
    """Curated users where the newest copy per id wins."""
    return curate.silver_users(_raw(spark, root, "users"), newest=True)


SILVER_TRANSACTIONS_SQL = sql.silver_sql("transactions")
SILVER_MERCHANTS_SQL = sql.silver_sql("merchants")
SILVER_USERS_SQL = sql.silver_sql("users")
SILVER_TRANSACTIONS_LATEST_SQL = sql.silver_sql("transactions", newest=True)
SILVER_MERCHANTS_LATEST_SQL = sql.silver_sql("merchants", newest=True)
SILVER_USERS_LATEST_SQL = sql.silver_sql("users", newest=True)


def dedup_latest(spark: SparkSession, root: str) -> DataFrame:
    """Newest landed row per transaction id, raw and unchecked."""
    return dedup.keep_latest(_raw(spark, root, "transactions"), "transaction_id")


DEDUP_LATEST_SQL = sql.survivor_sql("landed_transactions", "transaction_id", sql.TX_RAW, newest=True)


# --- quality rules --------------------------------------------------------------------

def expect_or_drop(spark: SparkSession, root: str) -> DataFrame:
    """Cleansed, undeduplicated transactions that pass all five rules."""
    cleansed = curate.cleanse_transactions(_raw(spark, root, "transactions"))
    kept = quality.expect_or_drop(cleansed, quality.TRANSACTION_RULES)
    return kept.select(*curate.SILVER_TRANSACTION_COLUMNS)


EXPECT_OR_DROP_SQL = f"""
SELECT * FROM ({sql.tx_cleansed_sql('SELECT * FROM landed_transactions')})
WHERE {sql.TX_RULES_SQL}"""


def expectation_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset and rule: deduplicated rows, failures, drops and rows written."""
    parts = [quality.rule_counts(curate.deduplicated(_raw(spark, root, ds), ds), ds, curate.RULES[ds])
             for ds in ("transactions", "merchants", "users")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _metrics_sql(dataset: str, deduped: str, rules) -> str:
    fails = [f"NOT coalesce({r.predicate}, false)" for r in rules]
    any_fail = " OR ".join(f"({f})" for f in fails)
    rows = []
    for r, f in zip(rules, fails):
        rows.append(f"""SELECT '{dataset}' AS dataset, '{r.name}' AS rule,
       count(*)::BIGINT AS input_records, count(*) FILTER (WHERE {f})::BIGINT AS failed_records,
       count(*) FILTER (WHERE {any_fail})::BIGINT AS dropped_records,
       (count(*) - count(*) FILTER (WHERE {any_fail}))::BIGINT AS output_records
FROM ({deduped})""")
    return "\nUNION ALL\n".join(rows)


EXPECTATION_METRICS_SQL = "\nUNION ALL\n".join([
    _metrics_sql("transactions", sql.tx_cleansed_sql(
        sql.survivor_sql("landed_transactions", "transaction_id", sql.TX_RAW)), quality.TRANSACTION_RULES),
    _metrics_sql("merchants", sql.merchant_cleansed_sql(
        sql.survivor_sql("landed_merchants", "merchant_id", sql.MERCHANT_RAW)), quality.MERCHANT_RULES),
    _metrics_sql("users", sql.user_cleansed_sql(
        sql.survivor_sql("landed_users", "user_id", sql.USER_RAW)), quality.USER_RULES),
])


def domain_violations(spark: SparkSession, root: str) -> DataFrame:
    """Curated values outside the allowed lists, per checked column."""
    tx = silver_transactions(spark, root)
    merchants = silver_merchants(spark, root)
    checks = {
        "transactions": [("currency", cleanse.VALID_CURRENCIES), ("channel", cleanse.VALID_CHANNELS),
                         ("transaction_type", cleanse.VALID_TX_TYPES), ("status", cleanse.VALID_STATUS)],
        "merchants": [("country", cleanse.VALID_COUNTRIES)],
    }
    frames = {"transactions": tx, "merchants": merchants}
    out = None
    for table, cols in checks.items():
        aggs = [F.count(F.lit(1)).alias("checked_rows")]
        for name, allowed in cols:
            aggs.append(F.count_if(F.col(name).isNull()).alias(f"null_{name}"))
            aggs.append(F.count_if(F.col(name).isNotNull() & ~F.col(name).isin(allowed))
                        .alias(f"bad_{name}"))
        per_col = F.array(*[F.struct(F.lit(n).alias("column_name"),
                                     F.col(f"null_{n}").alias("null_rows"),
                                     F.col(f"bad_{n}").alias("invalid_rows")) for n, _ in cols])
        part = (frames[table].agg(*aggs)
                .select(F.lit(table).alias("table_name"), "checked_rows", F.inline(per_col))
                .select("table_name", "column_name", "checked_rows", "null_rows", "invalid_rows"))
        out = part if out is None else out.unionByName(part)
    return out


def _violations_sql(table: str, source: str, column: str, allowed: list[str]) -> str:
    values = ", ".join(f"'{v}'" for v in allowed)
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*)::BIGINT AS checked_rows,
       count(*) FILTER (WHERE {column} IS NULL)::BIGINT AS null_rows,
       count(*) FILTER (WHERE {column} IS NOT NULL AND {column} NOT IN ({values}))::BIGINT AS invalid_rows
FROM ({source})"""


DOMAIN_VIOLATIONS_SQL = "\nUNION ALL\n".join([
    _violations_sql("transactions", SILVER_TRANSACTIONS_SQL, "currency", cleanse.VALID_CURRENCIES),
    _violations_sql("transactions", SILVER_TRANSACTIONS_SQL, "channel", cleanse.VALID_CHANNELS),
    _violations_sql("transactions", SILVER_TRANSACTIONS_SQL, "transaction_type", cleanse.VALID_TX_TYPES),
    _violations_sql("transactions", SILVER_TRANSACTIONS_SQL, "status", cleanse.VALID_STATUS),
    _violations_sql("merchants", SILVER_MERCHANTS_SQL, "country", cleanse.VALID_COUNTRIES),
])


# --- audit and quarantine -------------------------------------------------------------

def audit_processing(spark: SparkSession, root: str) -> DataFrame:
    """Landed merchants with a source name and one processing stamp per run."""
    return audit.add_processing_audit(_raw(spark, root, "merchants"), "merchants_audit")


def quarantine_envelope(spark: SparkSession, root: str, reason: str = "revisión manual") -> DataFrame:
    """Every landed merchant wrapped as a quarantine record with the given reason."""
    return quarantine.envelope(_raw(spark, root, "merchants"), "merchants", reason)


def quarantine_transactions(spark: SparkSession, root: str) -> DataFrame:
    return quarantine.quarantine_transactions(_raw(spark, root, "transactions"))


def quarantine_users(spark: SparkSession, root: str) -> DataFrame:
    return quarantine.quarantine_users(_raw(spark, root, "users"))


def quarantine_merchants(spark: SparkSession, root: str) -> DataFrame:
    return quarantine.quarantine_merchants(_raw(spark, root, "merchants"))


def quarantine_union(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table over the three landed tables, repeats kept."""
    stamp = F.current_timestamp()
    return quarantine.quarantine_union(_raw(spark, root, "transactions"), _raw(spark, root, "users"),
                                       _raw(spark, root, "merchants"), stamp)


def quarantine_complete(spark: SparkSession, root: str) -> DataFrame:
    """Exactly the deduplicated rows the curated tables drop, with failed rule names.

    Rules are evaluated on the cleansed survivor; the JSON copy holds the
    survivor's raw values.
    """
    stamp = F.current_timestamp()
    out = None
    for ds in ("transactions", "merchants", "users"):
        raw = _raw(spark, root, ds)
        kept = curate.survivors(raw, ds)
        with_raw = kept.select(*[F.col(c).alias(f"_raw_{c}") for c in raw.columns],
                               *[F.col(c) for c in raw.columns])
        reasons = curate.CLEANSERS[ds](with_raw).withColumn(
            "_reason", quality.failed_rule_names(curate.RULES[ds]))
        failing = reasons.filter(F.col("_reason").isNotNull()).select(
            *[F.col(f"_raw_{c}").alias(c) for c in raw.columns], "_reason")
        env = quarantine.envelope(failing, ds, F.col("_reason"), stamp, row_columns=raw.columns)
        out = env if out is None else out.unionByName(env)
    return out
