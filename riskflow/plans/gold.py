"""Jobs over curated tables: risk KPIs, anomalies, channel summary, star schema, privacy.

Each job takes the session and the folder holding the landed tables, curates
what it needs and returns a DataFrame. ``*_SQL`` constants state the same
results in DuckDB SQL for the test suite; jobs whose output carries a run
time or an estimate have none and are tested by their laws instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskflow.operators import curate, privacy, risk, star
from riskflow.plans import sql
from riskflow.sources.landed import read_landed, read_table

# Reader used by the single-reader views when none is named.
DEFAULT_READER = "risk.analyst01"


def _silver(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    return curate.curate(read_landed(spark, root, dataset), dataset)


def _kpis(spark: SparkSession, root: str) -> DataFrame:
    return risk.risk_kpis(_silver(spark, root, "transactions"), _silver(spark, root, "merchants"))


def merchant_risk_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant and day, the 7-day rolling reversal rate and its daily change."""
    return risk.merchant_risk_trend(_silver(spark, root, "transactions"))


def merchant_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    return risk.merchant_daily_metrics(_silver(spark, root, "transactions"))


def reversal_rate(spark: SparkSession, root: str) -> DataFrame:
    return risk.reversal_rate(merchant_daily_metrics(spark, root))


def risk_score(spark: SparkSession, root: str) -> DataFrame:
    return risk.risk_score(merchant_daily_metrics(spark, root))


def risk_kpis(spark: SparkSession, root: str) -> DataFrame:
    return _kpis(spark, root)


def anomalies(spark: SparkSession, root: str) -> DataFrame:
    return risk.anomalies(_kpis(spark, root))


def anomalies_volume_floor(spark: SparkSession, root: str, min_volume: int = 20) -> DataFrame:
    return risk.anomalies(_kpis(spark, root), min_volume=min_volume)


def channel_summary(spark: SparkSession, root: str) -> DataFrame:
    return risk.channel_summary(_silver(spark, root, "transactions"))


def channel_active_entities(spark: SparkSession, root: str) -> DataFrame:
    return risk.active_entities(_silver(spark, root, "transactions"))


def channel_active_entities_exact(spark: SparkSession, root: str) -> DataFrame:
    return risk.active_entities(_silver(spark, root, "transactions"), exact=True)


def fact_transactions(spark: SparkSession, root: str) -> DataFrame:
    tx = _silver(spark, root, "transactions")
    return star.fact_transactions(tx, risk.risk_kpis(tx, _silver(spark, root, "merchants")))


def fact_transactions_currency_matched(spark: SparkSession, root: str) -> DataFrame:
    tx = _silver(spark, root, "transactions")
    return star.fact_transactions(tx, risk.risk_kpis(tx, _silver(spark, root, "merchants")),
                                  match_currency=True)


def star_schema_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly risk figures over the star schema, users of all readers included."""
    tx, merchants, users = (_silver(spark, root, dataset) for dataset in ("transactions", "merchants", "users"))
    fact = star.fact_transactions(tx, risk.risk_kpis(tx, merchants))
    return star.monthly_report(fact, star.dim_date(spark), star.dim_merchant(merchants), star.dim_user(users), star.dim_channel(tx))


def reversal_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every curated reversal with the transaction that it reverses."""
    return risk.reversal_reconciliation(_silver(spark, root, "transactions"))


def dim_merchant(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_merchant(_silver(spark, root, "merchants"))


def dim_channel(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_channel(_silver(spark, root, "transactions"))


def _groups(spark: SparkSession, root: str, principal: str) -> frozenset[str]:
    return privacy.reader_groups(read_table(spark, root, "access_members"), principal)


def dim_user(spark: SparkSession, root: str, principal: str = DEFAULT_READER) -> DataFrame:
    """The user dimension as ``principal`` sees it, evaluated on read."""
    users = privacy.secured_users(_silver(spark, root, "users"), _groups(spark, root, principal))
    return star.dim_user(users)


def secured_users(spark: SparkSession, root: str, principal: str = DEFAULT_READER) -> DataFrame:
    return privacy.secured_users(_silver(spark, root, "users"), _groups(spark, root, principal))


def mask_pii(spark: SparkSession, root: str, groups=("riesgo",)) -> DataFrame:
    return privacy.mask_users(_silver(spark, root, "users"), groups)


def row_filter_users(spark: SparkSession, root: str, groups=("riesgo",)) -> DataFrame:
    return privacy.row_filter_users(_silver(spark, root, "users"), groups)


def model_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the five star-schema views (the user view unfiltered)."""
    tx = _silver(spark, root, "transactions")
    merchants = _silver(spark, root, "merchants")
    views = {
        "fact_transactions": star.fact_transactions(tx, risk.risk_kpis(tx, merchants)),
        "dim_merchant": star.dim_merchant(merchants),
        "dim_user": star.dim_user(_silver(spark, root, "users")),
        "dim_channel": star.dim_channel(tx),
        "dim_date": star.dim_date(spark),
    }
    return star.model_row_counts(views)


# --- reference SQL (DuckDB) ----------------------------------------------------------------

_SILVER_TX = sql.silver_sql("transactions")
_SILVER_MERCHANTS = sql.silver_sql("merchants")
_SILVER_USERS = sql.silver_sql("users")

MERCHANT_DAILY_METRICS_SQL = f"""
SELECT merchant_id, channel, currency, fecha, total_transactions, total_amount,
       CAST(printf('%d.%06d', avg_micro // 1000000, avg_micro % 1000000) AS DECIMAL(22,6)) AS avg_amount,
       total_reversas, monto_aprobado
FROM (SELECT merchant_id, channel, currency, transaction_date AS fecha,
             count(*)::BIGINT AS total_transactions,
             CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
             (20000 * sum(CAST(amount * 100 AS HUGEINT)) + count(*)) // (2 * count(*)) AS avg_micro,
             count(*) FILTER (WHERE transaction_type = 'reversa')::BIGINT AS total_reversas,
             CAST(coalesce(sum(amount) FILTER (WHERE status = 'aprobado'), 0) AS DECIMAL(28,2))
                 AS monto_aprobado
      FROM ({_SILVER_TX}) GROUP BY ALL)"""

_BASIS = "((20000 * total_reversas + total_transactions) // (2 * total_transactions))"
_TIER = "(CASE WHEN avg_amount > 5000 THEN 30 WHEN avg_amount > 1000 THEN 15 ELSE 5 END)"

REVERSAL_RATE_SQL = f"""
SELECT merchant_id, channel, currency, fecha, total_transactions, total_reversas,
       {_BASIS} / 10000.0 AS tasa_reversa
FROM ({MERCHANT_DAILY_METRICS_SQL})"""

_SCORED = f"""
SELECT *, {_BASIS} / 10000.0 AS tasa_reversa,
       (((7 * {_BASIS} + 5) // 10) + 100 * {_TIER}) / 100.0 AS score_riesgo
FROM ({MERCHANT_DAILY_METRICS_SQL})"""

RISK_SCORE_SQL = f"""
SELECT merchant_id, channel, currency, fecha, avg_amount, tasa_reversa, score_riesgo
FROM ({_SCORED})"""

RISK_KPIS_SQL = f"""
SELECT k.merchant_id, m.merchant_name, m.category, m.country, k.channel, k.currency, k.fecha,
       k.total_transactions, k.total_amount, k.monto_aprobado, k.avg_amount, k.total_reversas,
       k.tasa_reversa, k.score_riesgo, m.risk_level
FROM ({_SCORED}) k LEFT JOIN ({_SILVER_MERCHANTS}) m ON k.merchant_id = m.merchant_id"""

CHANNEL_ACTIVE_ENTITIES_EXACT_SQL = f"""
SELECT channel, transaction_date AS fecha,
       count(DISTINCT merchant_id)::BIGINT AS merchants_activos,
       count(DISTINCT user_id)::BIGINT AS usuarios_activos
FROM ({_SILVER_TX}) GROUP BY ALL"""

_FACT_COLS = ", ".join(f"t.{c}" for c in star.FACT_COLUMNS[:10])

FACT_TRANSACTIONS_SQL = f"""
SELECT {_FACT_COLS}, k.tasa_reversa, k.score_riesgo
FROM ({_SILVER_TX}) t LEFT JOIN ({RISK_KPIS_SQL}) k
  ON t.merchant_id = k.merchant_id AND t.channel = k.channel AND t.transaction_date = k.fecha"""

FACT_TRANSACTIONS_CURRENCY_MATCHED_SQL = f"""
SELECT {_FACT_COLS}, k.tasa_reversa, k.score_riesgo
FROM ({_SILVER_TX}) t LEFT JOIN ({RISK_KPIS_SQL}) k
  ON t.merchant_id = k.merchant_id AND t.channel = k.channel AND t.transaction_date = k.fecha
 AND t.currency = k.currency"""

DIM_MERCHANT_SQL = f"SELECT {', '.join(star.DIM_MERCHANT_COLUMNS)} FROM ({_SILVER_MERCHANTS})"

_CHANNEL_CASE = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in star.CHANNEL_NAMES.items())
DIM_CHANNEL_SQL = f"""
SELECT DISTINCT channel AS channel_id, CASE channel {_CHANNEL_CASE} END AS channel_name
FROM ({_SILVER_TX})"""


def _reader_sql(principal: str) -> str:
    groups = f"(SELECT DISTINCT group_name FROM access_members WHERE principal = '{principal}')"
    sees = f"EXISTS (SELECT 1 FROM {groups} g WHERE g.group_name IN ('ingenieria', 'riesgo'))"
    unmasked = f"EXISTS (SELECT 1 FROM {groups} g WHERE g.group_name = 'ingenieria')"
    cols = ", ".join(
        f"CASE WHEN {unmasked} THEN {c} ELSE '***MASKED***' END AS {c}"
        if c in privacy.PERSONAL_COLUMNS else c
        for c in curate.SILVER_USER_COLUMNS)
    return f"SELECT {cols} FROM ({_SILVER_USERS}) WHERE {sees}"


SECURED_USERS_SQL = _reader_sql(DEFAULT_READER)
DIM_USER_SQL = f"SELECT {', '.join(star.DIM_USER_COLUMNS)} FROM ({SECURED_USERS_SQL})"
MASK_PII_SQL = f"""
SELECT user_id, '***MASKED***' AS full_name, '***MASKED***' AS document_id,
       '***MASKED***' AS email, '***MASKED***' AS phone
FROM ({_SILVER_USERS})"""
ROW_FILTER_USERS_SQL = f"SELECT * FROM ({_SILVER_USERS})"

MODEL_ROW_COUNTS_SQL = f"""
SELECT vista, total_filas FROM (
  SELECT 'dim_channel' AS vista, count(*)::BIGINT AS total_filas FROM ({DIM_CHANNEL_SQL})
  UNION ALL SELECT 'dim_date', (DATE '2030-12-31' - DATE '2023-01-01' + 1)::BIGINT
  UNION ALL SELECT 'dim_merchant', count(*)::BIGINT FROM ({_SILVER_MERCHANTS})
  UNION ALL SELECT 'dim_user', count(*)::BIGINT FROM ({_SILVER_USERS})
  UNION ALL SELECT 'fact_transactions', count(*)::BIGINT FROM ({FACT_TRANSACTIONS_SQL}))
ORDER BY vista"""

MERCHANT_RISK_TREND_SQL = f"""
SELECT merchant_id, fecha, total_transactions, total_reversas, transactions_7d, reversas_7d,
       tasa_reversa_7d,
       round(tasa_reversa_7d - lag(tasa_reversa_7d) OVER (PARTITION BY merchant_id ORDER BY fecha), 4)
           AS cambio_tasa_7d
FROM (
  SELECT *, ((20000 * reversas_7d + transactions_7d) // (2 * transactions_7d)) / 10000.0 AS tasa_reversa_7d
  FROM (
    SELECT *, sum(total_transactions) OVER w AS transactions_7d, sum(total_reversas) OVER w AS reversas_7d
    FROM (SELECT merchant_id, transaction_date AS fecha, count(*)::BIGINT AS total_transactions,
                 count(*) FILTER (WHERE transaction_type = 'reversa')::BIGINT AS total_reversas
          FROM ({_SILVER_TX}) WHERE merchant_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2)
    WINDOW w AS (PARTITION BY merchant_id ORDER BY fecha RANGE BETWEEN INTERVAL 6 DAYS PRECEDING
                 AND CURRENT ROW)))"""

STAR_SCHEMA_REPORT_SQL = f"""
SELECT *, ((20000 * total_reversas + total_transactions) // (2 * total_transactions)) / 10000.0 AS tasa_reversa
FROM (SELECT year(t.transaction_date)::INT AS anio, month(t.transaction_date)::INT AS mes, m.category, u.segment,
             CASE t.channel {_CHANNEL_CASE} END AS channel_name, t.currency, count(*)::BIGINT AS total_transactions,
             CAST(sum(t.amount) AS DECIMAL(28,2)) AS total_amount,
             count(*) FILTER (WHERE t.transaction_type = 'reversa')::BIGINT AS total_reversas
      FROM ({_SILVER_TX}) t
      LEFT JOIN ({_SILVER_MERCHANTS}) m ON t.merchant_id = m.merchant_id
      LEFT JOIN ({_SILVER_USERS}) u ON t.user_id = u.user_id GROUP BY ALL)"""

REVERSAL_RECONCILIATION_SQL = f"""
WITH t AS MATERIALIZED ({_SILVER_TX})
SELECT r.transaction_id, r.merchant_id, r.user_id, r.amount, r.currency, r.transaction_date, r.reference_id,
       o.merchant_id AS original_merchant_id, o.user_id AS original_user_id, o.transaction_type AS original_type,
       o.amount AS original_amount, o.currency AS original_currency, o.transaction_date AS original_date,
       CASE WHEN r.reference_id <> 'SIN_REFERENCIA' THEN count(*) OVER (PARTITION BY r.reference_id) END AS reversals_of_reference
FROM t r LEFT JOIN t o ON r.reference_id = o.transaction_id AND r.reference_id <> 'SIN_REFERENCIA'
WHERE r.transaction_type = 'reversa'"""
