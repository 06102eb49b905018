"""Jobs for auditors and downstream systems: what became of landed records, and what was known when."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from riskflow.operators import curate, history
from riskflow.plans import sql
from riskflow.sources.landed import LANDED_TABLES, read_landed


def landing_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Account for every landed record, file by file, so that none vanishes unseen."""
    return reduce(DataFrame.union, [history.account_by_file(read_landed(spark, root, dataset), dataset) for dataset in LANDED_TABLES])


def merchant_risk_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Curated transactions beside their merchant's rating at the time, so that new ratings don't rewrite the past."""
    return history.merchant_risk_as_of(curate.silver_transactions(read_landed(spark, root, "transactions")), read_landed(spark, root, "merchants"))


def user_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Changes of the users table by each ingestion, for systems that keep a copy of it."""
    return history.user_changes(read_landed(spark, root, "users"))


# --- reference SQL (DuckDB) ----------------------------------------------------------------

def _account_sql(dataset: str, key: str, raw: list[str], cleansed: str, rules: str, rejected: str) -> str:
    """Classify every single row by its place among the copies of its id."""
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in ["_ingestion_date", "source_file", *raw, "_source_system"])
    return f"""
SELECT '{dataset}' AS fuente_origen, source_file, count(*), count(*) FILTER (WHERE class = 'curated'), count(*) FILTER (WHERE class = 'quarantined'),
       count(*) FILTER (WHERE class = 'repeated'), count(*) FILTER (WHERE class = 'lost')
FROM (SELECT source_file, CASE WHEN place = 1 AND {key} IN (SELECT {key} FROM ({cleansed}) WHERE {rules}) THEN 'curated'
                               WHEN coalesce({rejected}, false) THEN 'quarantined'
                               WHEN {key} IN (SELECT {key} FROM ({cleansed}) WHERE {rules}) THEN 'repeated' ELSE 'lost' END AS class
      FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS place FROM landed_{dataset}))
GROUP BY source_file"""


LANDING_RECONCILIATION_SQL = " UNION ALL ".join([
    _account_sql("transactions", "transaction_id", sql.TX_RAW,
                 sql.tx_cleansed_sql(sql.survivor_sql("landed_transactions", "transaction_id", sql.TX_RAW)), sql.TX_RULES_SQL,
                 f"transaction_id IS NULL OR user_id IS NULL OR merchant_id IS NULL OR {sql.amount_sql('amount')} <= 0"),
    _account_sql("merchants", "merchant_id", sql.MERCHANT_RAW,
                 sql.merchant_cleansed_sql(sql.survivor_sql("landed_merchants", "merchant_id", sql.MERCHANT_RAW)), sql.MERCHANT_RULES_SQL,
                 "merchant_id IS NULL OR merchant_name IS NULL"),
    _account_sql("users", "user_id", sql.USER_RAW,
                 sql.user_cleansed_sql(sql.survivor_sql("landed_users", "user_id", sql.USER_RAW)), sql.USER_RULES_SQL,
                 "user_id IS NULL OR email IS NULL"),
])

_NEWEST = ", ".join(f"{c} DESC NULLS LAST" for c in ["v._ingestion_date", "v.source_file", *(f"v.{c}" for c in sql.MERCHANT_RAW)])
MERCHANT_RISK_AS_OF_SQL = f"""
WITH pairs AS (
  SELECT t.transaction_id, lower(trim(v.status)) AS status, lower(trim(v.risk_level)) AS risk_level, v._ingestion_date AS since,
         v._ingestion_date <= t._ingestion_date AS known,
         row_number() OVER (PARTITION BY t.transaction_id, v._ingestion_date <= t._ingestion_date ORDER BY {_NEWEST}) AS place,
         row_number() OVER (PARTITION BY t.transaction_id ORDER BY {_NEWEST}) AS place_of_all
  FROM ({sql.silver_sql("transactions")}) t JOIN landed_merchants v ON v.merchant_id = t.merchant_id AND v.merchant_name IS NOT NULL)
SELECT t.transaction_id, t.merchant_id, t.transaction_date, t._ingestion_date, k.status, k.risk_level, k.since, l.risk_level
FROM ({sql.silver_sql("transactions")}) t
LEFT JOIN (SELECT * FROM pairs WHERE known AND place = 1) k USING (transaction_id)
LEFT JOIN (SELECT * FROM pairs WHERE place_of_all = 1) l USING (transaction_id)"""

_USER = ", ".join(["user_id", "full_name", "document_id", "email", "phone", "country", "segment", "registration_date"])
_USER_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in ["_ingestion_date", "source_file", *sql.USER_RAW])
USER_CHANGE_FEED_SQL = f"""
WITH stamps AS (SELECT moment, lag(moment) OVER (ORDER BY moment) AS before FROM (SELECT DISTINCT _ingestion_date AS moment FROM landed_users)),
newest AS (
  SELECT * FROM (SELECT s.moment, u.*, row_number() OVER (PARTITION BY s.moment, u.user_id ORDER BY {_USER_ORDER}) AS place
                 FROM stamps s JOIN landed_users u ON u._ingestion_date <= s.moment) WHERE place = 1),
states AS (SELECT moment, user_id, row({_USER}) AS state
           FROM (SELECT moment, user_id, trim(full_name) AS full_name, document_id, lower(trim(email)) AS email, phone, country,
                                             lower(trim(segment)) AS segment, {sql.date_sql("registration_date")} AS registration_date FROM newest)
           WHERE {sql.USER_RULES_SQL}),
changes AS (
  SELECT s.moment, n.state AS new, o.state AS old
  FROM stamps s JOIN states n ON n.moment = s.moment LEFT JOIN states o ON o.moment = s.before AND o.user_id = n.user_id
  UNION ALL
  SELECT s.moment, NULL, o.state FROM stamps s JOIN states o ON o.moment = s.before
  WHERE NOT EXISTS (SELECT 1 FROM states n WHERE n.moment = s.moment AND n.user_id = o.user_id))
SELECT kind, moment, state[1], state[2], state[3], state[4], state[5], state[6], state[7], state[8] FROM (
  SELECT 'insert' AS kind, moment, new AS state FROM changes WHERE old IS NULL
  UNION ALL SELECT 'delete', moment, old FROM changes WHERE new IS NULL
  UNION ALL SELECT 'update_preimage', moment, old FROM changes WHERE old IS NOT NULL AND new IS NOT NULL AND old IS DISTINCT FROM new
  UNION ALL SELECT 'update_postimage', moment, new FROM changes WHERE old IS NOT NULL AND new IS NOT NULL AND old IS DISTINCT FROM new)"""
