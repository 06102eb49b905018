"""Star schema: the transaction fact and its merchant, user, channel and date dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.operators.risk import TOTAL_TYPE, rounded_rate

FACT_COLUMNS = [
    "transaction_id", "user_id", "merchant_id", "channel", "transaction_type", "amount",
    "currency", "transaction_date", "status", "reference_id", "tasa_reversa", "score_riesgo",
]
DIM_MERCHANT_COLUMNS = [
    "merchant_id", "merchant_name", "category", "country", "affiliation_date", "status",
    "risk_level",
]
DIM_USER_COLUMNS = [
    "user_id", "full_name", "document_id", "email", "phone", "country", "segment",
    "registration_date",
]

# Display names of the known channels; other channel values have none.
CHANNEL_NAMES = {
    "web": "Portal Web",
    "app": "Aplicación Móvil",
    "pos": "Punto de Venta Físico",
}

# Calendar span of the date dimension.
CALENDAR_START = date(2023, 1, 1)
CALENDAR_END = date(2030, 12, 31)


def fact_transactions(tx: DataFrame, kpis: DataFrame, match_currency: bool = False) -> DataFrame:
    """Each curated transaction with the rate and score of its KPI group.

    By default the join matches merchant, channel and day only, so a group
    present in k currencies gives k rows per transaction; ``match_currency``
    also matches currency and gives exactly one row per transaction. Both are
    left equi-joins: the planner shuffles both sides on the keys (adaptive
    execution may turn the KPI side into a broadcast once it measures it, and
    splits skewed key partitions).
    """
    keys = ["merchant_id", "channel", "fecha"] + (["currency"] if match_currency else [])
    right = kpis.select(*keys, "tasa_reversa", "score_riesgo")
    left = tx.select(*FACT_COLUMNS[:10])
    cond = [left[k] == right[k] for k in ["merchant_id", "channel"]]
    cond.append(left["transaction_date"] == right["fecha"])
    if match_currency:
        cond.append(left["currency"] == right["currency"])
    joined = left.join(right, cond, "left")
    return joined.select(*[left[c] for c in FACT_COLUMNS[:10]], right["tasa_reversa"],
                         right["score_riesgo"])


def dim_merchant(merchants: DataFrame) -> DataFrame:
    return merchants.select(*DIM_MERCHANT_COLUMNS)


def dim_user(users: DataFrame) -> DataFrame:
    return users.select(*DIM_USER_COLUMNS)


def channel_name(c: str = "channel_id"):
    expr = None
    for value, name in CHANNEL_NAMES.items():
        expr = (F.when(F.col(c) == value, F.lit(name)) if expr is None
                else expr.when(F.col(c) == value, F.lit(name)))
    return expr


def dim_channel(tx: DataFrame) -> DataFrame:
    """Distinct channel values (NULL once) with their display names."""
    channels = tx.select(F.col("channel").alias("channel_id")).distinct()
    return channels.withColumn("channel_name", channel_name("channel_id"))


def dim_date(spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """Gap-free calendar, one row per day, with English month and day names.

    ``semana_anio`` is the ISO week; Spark numbers Sunday 1 and Saturday 7.
    """
    days = spark.sql(
        "SELECT explode(sequence(to_date(:start), to_date(:end), interval 1 day)) AS fecha",
        args={"start": start.isoformat(), "end": end.isoformat()})
    d = F.col("fecha")
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("anio"),
        F.quarter(d).alias("trimestre"),
        F.month(d).alias("mes"),
        F.date_format(d, "MMMM").alias("nombre_mes"),
        F.weekofyear(d).alias("semana_anio"),
        F.dayofmonth(d).alias("dia_mes"),
        F.date_format(d, "EEEE").alias("nombre_dia"),
        F.dayofweek(d).isin(1, 7).alias("es_fin_semana"),
    )


def model_row_counts(views: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named view (``vista, total_filas``), sorted by name."""
    counts = None
    for name in sorted(views):
        one = views[name].agg(F.count(F.lit(1)).alias("total_filas")).select(
            F.lit(name).alias("vista"), "total_filas")
        counts = one if counts is None else counts.unionByName(one)
    return counts.orderBy("vista")


def monthly_report(fact: DataFrame, dates: DataFrame, merchants: DataFrame, users: DataFrame, channels: DataFrame) -> DataFrame:
    """Volume, amount and reversal rate per month, merchant category, user segment, channel name and currency.

    The fact repeats a transaction for every currency of its merchant, channel
    and day; its distinct transactions are counted. Where only they are read,
    Spark leaves out the join behind the repetition.
    """
    columns = ["transaction_id", "user_id", "merchant_id", "channel", "transaction_type", "amount", "currency", "transaction_date"]
    rows = (fact.select(*columns).distinct()
            .join(dates.select(F.col("full_date").alias("transaction_date"), "anio", "mes"), "transaction_date", "left")
            .join(merchants.select("merchant_id", "category"), "merchant_id", "left")
            .join(users.select("user_id", "segment"), "user_id", "left")
            .join(channels.select(F.col("channel_id").alias("channel"), "channel_name"), "channel", "left"))
    return rows.groupBy("anio", "mes", "category", "segment", "channel_name", "currency").agg(
        F.count("*").alias("total_transactions"), F.sum("amount").cast(TOTAL_TYPE).alias("total_amount"),
        F.count_if(F.col("transaction_type") == "reversa").alias("total_reversas")).withColumn(
        "tasa_reversa", rounded_rate("total_reversas", "total_transactions"))
