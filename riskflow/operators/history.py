"""What was known when: accounts of landed records, past merchant ratings, changes of users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.operators import curate, dedup, quality, quarantine


def account_by_file(raw: DataFrame, dataset: str) -> DataFrame:
    """Per landing file, how many rows were curated, quarantined, repeated or lost.

    A row is repeated when another copy of its id is curated, and lost when it is
    in neither table. The copies of an id are counted per file before they meet
    the curated one, so an id sent very often stays small, and rows without an
    id, which are always quarantined, take no part in the join.
    """
    key = curate.KEYS[dataset]
    files = raw.groupBy("source_file").agg(
        F.count("*").alias("landed_rows"), F.count_if(quarantine.rejected(dataset)).alias("quarantined_rows"))
    copies = raw.where(~quarantine.rejected(dataset)).groupBy(key, "source_file").agg(F.count("*").alias("copies"))
    curated = quality.expect_or_drop(curate.deduplicated(raw, dataset), curate.RULES[dataset]).select(
        key, F.col("source_file").alias("curated_file"))
    known = copies.join(curated, key).groupBy("source_file").agg(
        F.sum("copies").alias("copies"), F.count_if(F.col("source_file") == F.col("curated_file")).alias("curated"))
    curated_rows, copies = F.coalesce("curated", F.lit(0)), F.coalesce("copies", F.lit(0))
    return files.join(known, "source_file", "left").select(
        F.lit(dataset).alias("fuente_origen"), "source_file", "landed_rows", curated_rows.alias("curated_rows"), "quarantined_rows",
        (copies - curated_rows).alias("repeated_rows"), (F.col("landed_rows") - F.col("quarantined_rows") - copies).alias("lost_rows"))


def merchant_risk_as_of(transactions: DataFrame, raw_merchants: DataFrame) -> DataFrame:
    """Curated transactions with their merchant's status and risk level when they landed, and its latest risk level.

    Each version of a merchant holds from its landing until the next one's. The
    first one also takes all earlier transactions, which see only the latest
    level of it, so that every transaction meets exactly one version.
    """
    named = raw_merchants.where("merchant_id IS NOT NULL AND merchant_name IS NOT NULL")
    versions = curate.cleanse_merchants(dedup.keep_latest(named, ["merchant_id", "_ingestion_date"]))
    by_time = Window.partitionBy("merchant_id").orderBy("_ingestion_date")
    periods = versions.select(
        F.col("merchant_id").alias("rated_id"), F.col("status").alias("rated_status"), F.col("risk_level").alias("rated_level"),
        F.col("_ingestion_date").alias("since"), F.lead("_ingestion_date").over(by_time).alias("until"),
        (F.row_number().over(by_time) == 1).alias("is_first"),
        F.last("risk_level").over(by_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("latest_risk_level"))
    landed = F.col("_ingestion_date")
    known = landed >= F.col("since")
    return transactions.join(
        periods, (F.col("merchant_id") == F.col("rated_id")) & (known | F.col("is_first")) & (F.col("until").isNull() | (landed < F.col("until"))),
        "left").select(
        "transaction_id", "merchant_id", "transaction_date", "_ingestion_date", F.when(known, F.col("rated_status")).alias("merchant_status"),
        F.when(known, F.col("rated_level")).alias("risk_level"), F.when(known, F.col("since")).alias("known_since"), "latest_risk_level")


def user_changes(raw: DataFrame) -> DataFrame:
    """Every insert, update and delete of the newest-wins users table, per ingestion.

    After each ingestion a user has the values of its newest copy, and is missing
    while that copy fails a rule. Only a user's own copies decide its changes, so
    neighbouring versions are compared instead of whole tables.
    """
    columns = curate.SILVER_USER_COLUMNS[:-1]
    versions = curate.cleanse_users(dedup.keep_latest(raw.where("user_id IS NOT NULL"), ["user_id", "_ingestion_date"]))
    state = F.when(quality.all_pass(curate.RULES["users"]), F.struct(*columns))
    states = versions.select("user_id", "_ingestion_date", state.alias("new")).withColumn(
        "old", F.lag("new").over(Window.partitionBy("user_id").orderBy("_ingestion_date")))
    old, new = F.col("old"), F.col("new")

    def change(kind: str, values: str) -> Column:
        return F.struct(F.lit(kind).alias("_change_type"), F.col(values).alias("user"))

    changes = (F.when(old.isNull(), F.array(change("insert", "new")))
               .when(new.isNull(), F.array(change("delete", "old")))
               .otherwise(F.array(change("update_preimage", "old"), change("update_postimage", "new"))))
    return states.where(~old.eqNullSafe(new)).select(F.col("_ingestion_date").alias("_commit_timestamp"), F.inline(changes)).select(
        "_change_type", "_commit_timestamp", "user.*")
