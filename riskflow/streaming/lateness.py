"""Rows that arrive behind the watermark, kept beside what quarantine says about them.

A file's watermark is the greatest time stamp of all files before it, by name,
minus the delay. Each micro-batch stores one line per file that it read, which
is all that later batches need to know of it.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskflow.operators import curate, quarantine
from riskflow.streaming import keyed, runner

COLUMNS = ["fuente_origen", "source_file", "_ingestion_date", "watermark", "registro_id", "motivo_rechazo", "fecha_procesamiento", "registro_original"]


def file_watermarks(files: DataFrame, delay: timedelta = timedelta(hours=1)) -> DataFrame:
    """``source_file`` and ``watermark`` from one row per file with its greatest time stamp, ``max_ts``."""
    earlier = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("source_file", (F.max("max_ts").over(earlier) - F.lit(delay)).alias("watermark"))


def late_rows(rows: DataFrame, watermarks: DataFrame, dataset: str) -> DataFrame:
    """The late ones of ``rows``, each with the reason for which quarantine takes it, if any, and its JSON copy."""
    late = rows.join(watermarks, "source_file").where("_ingestion_date <= watermark").select(*rows.columns, "watermark")
    reason = F.when(quarantine.rejected(dataset), F.lit(quarantine.REASONS[dataset]))
    return quarantine.with_envelope(late, dataset, reason, row_columns=rows.columns).withColumn(
        "registro_id", F.col(curate.KEYS[dataset])).select(*COLUMNS)


def keep_late_rows(stream: DataFrame, dataset: str, folder: str) -> None:
    """Read what is new in a stream of landed rows and add its late rows to the table in ``folder``.

    A micro-batch that is repeated after a failure writes nothing twice.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        files = batch.groupBy("source_file").agg(F.max("_ingestion_date").alias("max_ts"))
        keyed.write_once(files, f"{folder}/files/batch_id={batch_id}")
        known = batch.sparkSession.read.parquet(f"{folder}/files").where(F.col("batch_id") <= batch_id)
        keyed.write_once(late_rows(batch, file_watermarks(known), dataset), f"{folder}/late/batch_id={batch_id}")

    runner.run_available(stream.writeStream.foreachBatch(store).trigger(availableNow=True)
                         .option("checkpointLocation", f"{folder}/checkpoint").start())


def read_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/late").select(*COLUMNS)
