"""Reversal-based risk indicators over curated transactions.

Rates are rounded half-up in integer arithmetic rather than on doubles, so
ties such as 57 of 800 give 0.0713 on every engine: for ``r`` of ``n`` the
basis points are ``b = (20000·r + n) div (2·n)`` and the rate is ``b / 10000``.
All aggregates are grouped hash aggregates with partial aggregation before the
shuffle, so a merchant holding a large share of the rows costs one partial row
per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from riskflow.functions.cleanse import MISSING_REFERENCE

TOTAL_TYPE = DecimalType(28, 2)
MEAN_TYPE = DecimalType(22, 6)

METRIC_KEYS = ["merchant_id", "channel", "currency", "fecha"]
CHANNEL_KEYS = ["channel", "fecha"]

# Severity labels and the least rounded reversal rate of each, highest first.
SEVERITY_THRESHOLDS = (("CRITICA", 0.30), ("ALTA", 0.15), ("MEDIA", 0.05))
NORMAL = "NORMAL"

# Relative standard deviation of the active-entity estimates (HyperLogLog++).
ESTIMATE_RSD = 0.01

# Amount tiers of the risk score: (exclusive lower bound of the mean, points).
AMOUNT_TIERS = ((5000, 30), (1000, 15))
BASE_TIER = 5

RISK_KPI_COLUMNS = [
    "merchant_id", "merchant_name", "category", "country", "channel", "currency", "fecha",
    "total_transactions", "total_amount", "monto_aprobado", "avg_amount", "total_reversas",
    "tasa_reversa", "score_riesgo", "risk_level",
]
ANOMALY_COLUMNS = [
    "merchant_id", "merchant_name", "category", "country", "channel", "fecha",
    "total_transactions", "total_reversas", "tasa_reversa", "score_riesgo", "severidad",
    "detected_at",
]
CHANNEL_SUMMARY_COLUMNS = [
    "channel", "fecha", "total_transactions", "total_amount", "avg_amount", "total_reversas",
    "total_aprobadas", "merchants_activos", "usuarios_activos", "tasa_reversa", "tasa_aprobacion",
]


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative LONGs (``a div b``).

    ``a - a mod b`` is a multiple of ``b``, so the quotient of the two is an
    integer that floating-point division returns exactly.
    """
    a, b = a.cast("long"), b.cast("long")
    return ((a - F.pmod(a, b)) / b).cast("long")


def rate_basis_points(part: str | Column, whole: str | Column) -> Column:
    """``part / whole`` in basis points, rounded half-up exactly (LONG)."""
    p, w = _c(part).cast("long"), _c(whole).cast("long")
    return int_div(F.lit(20000) * p + w, F.lit(2) * w)


def rounded_rate(part: str | Column, whole: str | Column) -> Column:
    """``part / whole`` rounded half-up to four places, as DOUBLE."""
    return rate_basis_points(part, whole) / F.lit(10000.0)


def amount_tier(avg_amount: str | Column) -> Column:
    """30 above a mean of 5000, 15 above 1000, else 5, whatever the currency."""
    avg = _c(avg_amount)
    expr = None
    for bound, points in AMOUNT_TIERS:
        expr = (F.when(avg > bound, F.lit(points)) if expr is None
                else expr.when(avg > bound, F.lit(points)))
    return expr.otherwise(F.lit(BASE_TIER))


def score_from_basis(basis: str | Column, avg_amount: str | Column) -> Column:
    """Rounded rate × 70 plus the amount tier, rounded half-up to two places."""
    b = _c(basis).cast("long")
    hundredths = int_div(F.lit(7) * b + F.lit(5), F.lit(10))
    return (hundredths + F.lit(100) * amount_tier(avg_amount)) / F.lit(100.0)


def merchant_daily_metrics(tx: DataFrame) -> DataFrame:
    """Per merchant, channel, currency and day: counts, amounts and reversals."""
    return (tx.groupBy("merchant_id", "channel", "currency",
                       F.col("transaction_date").alias("fecha"))
            .agg(F.count(F.lit(1)).alias("total_transactions"),
                 F.sum("amount").cast(TOTAL_TYPE).alias("total_amount"),
                 F.avg("amount").cast(MEAN_TYPE).alias("avg_amount"),
                 F.count_if(F.col("transaction_type") == "reversa").alias("total_reversas"),
                 F.coalesce(F.sum(F.when(F.col("status") == "aprobado", F.col("amount"))),
                            F.lit(0)).cast(TOTAL_TYPE).alias("monto_aprobado")))


def with_rate_and_score(metrics: DataFrame) -> DataFrame:
    """Add ``tasa_reversa`` and ``score_riesgo`` to daily merchant metrics."""
    basis = rate_basis_points("total_reversas", "total_transactions")
    return (metrics.withColumn("_basis", basis)
            .withColumns({"tasa_reversa": F.col("_basis") / F.lit(10000.0),
                          "score_riesgo": score_from_basis("_basis", "avg_amount")})
            .drop("_basis"))


def reversal_rate(metrics: DataFrame) -> DataFrame:
    return metrics.select(*METRIC_KEYS, "total_transactions", "total_reversas",
                          rounded_rate("total_reversas", "total_transactions").alias("tasa_reversa"))


def risk_score(metrics: DataFrame) -> DataFrame:
    scored = with_rate_and_score(metrics)
    return scored.select(*METRIC_KEYS, "avg_amount", "tasa_reversa", "score_riesgo")


def enrich_with_merchants(scored: DataFrame, merchants: DataFrame) -> DataFrame:
    """Left-join scored metrics to curated merchant attributes (ids are unique)."""
    attrs = merchants.select("merchant_id", "merchant_name", "category", "country", "risk_level")
    return scored.join(attrs, "merchant_id", "left").select(*RISK_KPI_COLUMNS)


def risk_kpis(tx: DataFrame, merchants: DataFrame) -> DataFrame:
    """The risk KPI table: scored daily metrics with merchant attributes.

    Aggregation happens before the join, so the join's left side has one row
    per group, not per transaction.
    """
    return enrich_with_merchants(with_rate_and_score(merchant_daily_metrics(tx)), merchants)


def severity(rate: str | Column, thresholds=SEVERITY_THRESHOLDS) -> Column:
    r = _c(rate)
    expr = None
    for label, least in thresholds:
        expr = F.when(r >= least, F.lit(label)) if expr is None else expr.when(r >= least, F.lit(label))
    return expr.otherwise(F.lit(NORMAL))


def anomalies(kpis: DataFrame, thresholds=SEVERITY_THRESHOLDS, min_volume: int = 1,
              detected_at: Column | None = None) -> DataFrame:
    """Groups whose rounded reversal rate reaches a severity, stamped once per run.

    ``min_volume`` drops groups with fewer transactions (1 keeps every group).
    """
    stamp = detected_at if detected_at is not None else F.current_timestamp()
    flagged = kpis.withColumn("severidad", severity("tasa_reversa", thresholds))
    kept = flagged.filter((F.col("severidad") != NORMAL)
                          & (F.col("total_transactions") >= F.lit(min_volume)))
    return kept.withColumn("detected_at", stamp).select(*ANOMALY_COLUMNS)


def active_entities(tx: DataFrame, exact: bool = False, rsd: float = ESTIMATE_RSD) -> DataFrame:
    """Distinct non-NULL merchants and users per channel and day.

    The estimate is HyperLogLog++ with relative standard deviation ``rsd``.
    At 0.01 (16,384 registers per group) estimates stay within 10 % both for
    large groups and for groups of a handful of ids, where a coarser sketch
    already misses by one. ``exact=True`` counts exactly (Spark plans both
    distinct counts with partial deduplication).
    """
    if exact:
        m, u = F.count_distinct("merchant_id"), F.count_distinct("user_id")
    else:
        m = F.approx_count_distinct("merchant_id", rsd)
        u = F.approx_count_distinct("user_id", rsd)
    return (tx.groupBy("channel", F.col("transaction_date").alias("fecha"))
            .agg(m.alias("merchants_activos"), u.alias("usuarios_activos")))


def channel_summary_aggregates(rsd: float = ESTIMATE_RSD) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount").cast(TOTAL_TYPE).alias("total_amount"),
        F.avg("amount").cast(MEAN_TYPE).alias("avg_amount"),
        F.count_if(F.col("transaction_type") == "reversa").alias("total_reversas"),
        F.count_if(F.col("status") == "aprobado").alias("total_aprobadas"),
        F.approx_count_distinct("merchant_id", rsd).alias("merchants_activos"),
        F.approx_count_distinct("user_id", rsd).alias("usuarios_activos"),
    ]


def finish_channel_summary(grouped: DataFrame) -> DataFrame:
    return grouped.withColumns({
        "tasa_reversa": rounded_rate("total_reversas", "total_transactions"),
        "tasa_aprobacion": rounded_rate("total_aprobadas", "total_transactions"),
    }).select(*CHANNEL_SUMMARY_COLUMNS)


def channel_summary(tx: DataFrame, rsd: float = ESTIMATE_RSD) -> DataFrame:
    """Per channel and day: volume, amounts, reversals, approvals and their rates."""
    grouped = (tx.groupBy("channel", F.col("transaction_date").alias("fecha"))
               .agg(*channel_summary_aggregates(rsd)))
    return finish_channel_summary(grouped)


TREND_COLUMNS = ["merchant_id", "fecha", "total_transactions", "total_reversas",
                 "transactions_7d", "reversas_7d", "tasa_reversa_7d", "cambio_tasa_7d"]


def merchant_risk_trend(tx: DataFrame, days: int = 7) -> DataFrame:
    """Per merchant and day: the rolling reversal rate over the last ``days`` days.

    Transactions are first aggregated per merchant and day (all channels and
    currencies), so the window runs over one row per active day; a merchant
    holding a large share of the rows adds only its days. The rate is rounded
    half-up exactly like ``reversal_rate``; ``cambio_tasa_7d`` is the change
    from the merchant's previous active day (NULL on its first day).
    """
    daily = (tx.filter(F.col("merchant_id").isNotNull() & F.col("transaction_date").isNotNull())
             .groupBy("merchant_id", F.col("transaction_date").alias("fecha"))
             .agg(F.count(F.lit(1)).alias("total_transactions"),
                  F.count_if(F.col("transaction_type") == "reversa").alias("total_reversas")))
    day_number = F.unix_date(F.col("fecha"))
    rolling = (Window.partitionBy("merchant_id").orderBy(day_number)
               .rangeBetween(-(days - 1), Window.currentRow))
    trend = daily.withColumns({
        "transactions_7d": F.sum("total_transactions").over(rolling),
        "reversas_7d": F.sum("total_reversas").over(rolling),
    }).withColumn("tasa_reversa_7d", rounded_rate("reversas_7d", "transactions_7d"))
    previous = F.lag("tasa_reversa_7d").over(Window.partitionBy("merchant_id").orderBy("fecha"))
    change = F.round(F.col("tasa_reversa_7d") - previous, 4)
    return trend.withColumn("cambio_tasa_7d", change).select(*TREND_COLUMNS)


def reversal_reconciliation(tx: DataFrame) -> DataFrame:
    """Each reversal beside the transaction that it reverses.

    Originals and the number of their reversals are put together first, one row
    per reference, so each reversal meets one row however often its original was
    reversed. Reversals without a reference join on nothing: each gets a key of its
    own, which keeps their large number from meeting in one task.
    """
    reversals = tx.where("transaction_type = 'reversa'").select(
        "transaction_id", "merchant_id", "user_id", "amount", "currency", "transaction_date", "reference_id")
    referenced = F.col("reference_id") != MISSING_REFERENCE
    counts = reversals.where(referenced).groupBy(F.col("reference_id").alias("original_id")).agg(F.count("*").alias("reversals_of_reference"))
    originals = tx.select(F.col("transaction_id").alias("original_id"), F.col("merchant_id").alias("original_merchant_id"),
                          F.col("user_id").alias("original_user_id"), F.col("transaction_type").alias("original_type"),
                          F.col("amount").alias("original_amount"), F.col("currency").alias("original_currency"),
                          F.col("transaction_date").alias("original_date"))
    known = counts.join(originals, "original_id", "left")
    key = F.when(referenced, F.col("reference_id")).otherwise(F.col("transaction_id"))
    return reversals.withColumns({"original_id": key, "_referenced": referenced}).join(
        known.withColumn("_referenced", F.lit(True)), ["original_id", "_referenced"], "left").select(
        *reversals.columns, *originals.columns[1:], "reversals_of_reference")
