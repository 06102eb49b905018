"""Named tables on shared storage: append streams and atomically replaced snapshots.

*Appended* tables are Parquet folders written by Structured Streaming's file
sink. Its commit log (``_spark_metadata``) lists exactly the committed files,
so batch readers (``spark.read.parquet``) and stream readers both see each
appended row once, even after a writer was killed mid-batch.

*Replaced* tables (materialized views) are written whole as a new version
folder; only after the write has finished is a pointer to it published under
a new name. Readers resolve the newest pointer, so they see either the whole
old version or the whole new one, never a mix. A version may keep folders of
the one before it: tables stored by day replace only the days that changed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskflow.session import keep_progress_reports
from riskflow.sources import fs

POINTER_DIR = "_versions"


def append_stream(stream: DataFrame, table_path: str, checkpoint: str,
                  available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
    """Start appending ``stream`` to the Parquet table at ``table_path``."""
    keep_progress_reports(stream.sparkSession)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(table_path)


def read_appended(spark: SparkSession, table_path: str) -> DataFrame:
    """Snapshot of an appended table: exactly the committed rows.

    Tables appended per micro-batch into ``batch_id=<n>`` folders (see
    ``streaming.keyed``) are read without that folder column.
    """
    df = spark.read.parquet(table_path)
    return df.drop("batch_id") if "batch_id" in df.columns else df


def stream_appended(spark: SparkSession, table_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of an appended table's rows, each once across the reader's restarts."""
    schema = read_appended(spark, table_path).schema
    # Without this option files much older than the newest one are skipped.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path)


def _pointers(spark: SparkSession, table_path: str) -> list[str]:
    return fs.list_files(spark, f"{table_path.rstrip('/')}/{POINTER_DIR}", ".ptr")


def current_version(spark: SparkSession, table_path: str) -> list[str]:
    """Folders of the newest published version of a replaced table; none if there is no version."""
    pointers = _pointers(spark, table_path)
    return fs.read_text(spark, pointers[-1]).splitlines() if pointers else []


def versions(spark: SparkSession, table_path: str) -> int:
    """How many versions of a replaced table were published."""
    return len(_pointers(spark, table_path))


def _new_folder(spark: SparkSession, base: str) -> str:
    return f"{base}/v{versions(spark, base) + 1:09d}-{uuid.uuid4().hex[:8]}"


def _publish(spark: SparkSession, base: str, folders: list[str]) -> None:
    fs.mkdirs(spark, f"{base}/{POINTER_DIR}")
    fs.write_text(spark, f"{base}/{POINTER_DIR}/{versions(spark, base) + 1:09d}.ptr", "\n".join(folders))


def replace_table(df: DataFrame, table_path: str) -> str:
    """Write ``df`` as a new version of the table and publish it; returns the version folder."""
    base = table_path.rstrip("/")
    folder = _new_folder(df.sparkSession, base)
    df.write.mode("error").parquet(folder)
    _publish(df.sparkSession, base, [folder])
    return folder


def add_rows(df: DataFrame, table_path: str) -> None:
    """Add rows to a replaced table in a new version, or to a table appended per micro-batch.

    Stored rows are not written again, and streams of an appended table see the new ones.
    """
    spark, base = df.sparkSession, table_path.rstrip("/")
    stored = current_version(spark, base)
    if stored:
        folder = _new_folder(spark, base)
        df.write.mode("error").parquet(folder)
        _publish(spark, base, [*stored, folder])
        return
    # Micro-batches are numbered from 0 on, rows added by hand downwards from -1.
    added = sum("/batch_id=-" in folder for folder in fs.list_dirs(spark, base))
    df.write.mode("error").parquet(f"{base}/batch_id=-{added + 1}")


def _day_of(folder: str) -> str | None:
    """The day that a folder of a table stored by day holds."""
    return folder.rsplit("/_day=", 1)[1] if "/_day=" in folder else None


def replace_days(df: DataFrame, table_path: str, day: str, days: set[str], run: int) -> None:
    """Publish a version in which the rows of ``df`` replace those of ``days``; folders of other days stay as they are.

    ``day`` names the date column; no row of ``df`` lies on another day. ``run``
    is stored with the days written, see ``day_counts``.
    """
    spark, base = df.sparkSession, table_path.rstrip("/")
    kept = [folder for folder in current_version(spark, base) if _day_of(folder) not in days]
    folder = f"{_new_folder(spark, base)}/run={run}"
    if not kept:  # the first folder has no rows, so that a table without any day keeps its columns
        df.limit(0).write.parquet(f"{folder}/columns")
        kept = [f"{folder}/columns"]
    # Small days share a task and large ones are split.
    df.withColumn("_day", F.col(day)).hint("rebalance", F.col("_day")).write.partitionBy("_day").parquet(f"{folder}/days")
    _publish(spark, base, kept + [path for path in fs.list_dirs(spark, f"{folder}/days") if _day_of(path)])


def read_days(spark: SparkSession, table_path: str, days: set[str]) -> DataFrame | None:
    """Rows of some days of a table stored by day, reading only those; None if there is no version yet."""
    folders = current_version(spark, table_path)
    return spark.read.parquet(folders[0], *(folder for folder in folders if _day_of(folder) in days)) if folders else None


def day_counts(spark: SparkSession, table_path: str, day: str) -> DataFrame:
    """``fecha``, ``row_count`` and ``last_run``, the run that last wrote it, of each day of a table stored by day."""
    run = F.regexp_extract(F.col("_metadata.file_path"), "/run=([0-9]+)/", 1).cast("int")
    return read_snapshot(spark, table_path).groupBy(F.col(day).alias("fecha"), run.alias("last_run")).agg(
        F.count("*").alias("row_count")).select("fecha", "row_count", "last_run")


def read_snapshot(spark: SparkSession, table_path: str) -> DataFrame:
    """The current version of a replaced table."""
    folders = current_version(spark, table_path)
    if not folders:
        raise FileNotFoundError(f"no published version of {table_path}")
    return spark.read.parquet(*folders)


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """A replaced table's current version, or an appended table's committed rows."""
    if current_version(spark, table_path):
        return read_snapshot(spark, table_path)
    return read_appended(spark, table_path)


def row_count(spark: SparkSession, table_path: str, replaced: bool = True) -> int:
    df = read_snapshot(spark, table_path) if replaced else read_appended(spark, table_path)
    return df.count()
