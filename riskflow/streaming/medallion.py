"""Chained medallion streams: landed rows → curated tables → gold tables.

* The curated stream deduplicates a source stream behind a one-hour
  watermark on ``_ingestion_date`` (state kept in its checkpoint), cleanses
  the kept rows, drops rule failures and appends to the curated table with
  the file sink (exactly once across restarts).
* Gold streams read the curated table as a stream and maintain an
  unwindowed aggregate in complete mode; after every micro-batch the whole
  result so far replaces the stored gold table (see ``sources.tables``).

Per-batch input files, watermark, late rows and written rows come from the
query progress (see ``streaming.runner``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.operators import curate, quality, risk
from riskflow.operators.dedup import survivor_order
from riskflow.sources import tables
from riskflow.streaming import dedup as stream_dedup
from riskflow.streaming import keyed, runner
from riskflow.streaming.events import FlowEvent, append_events, now

WATERMARK_COLUMN = "_ingestion_date"
WATERMARK_DELAY = "1 hour"

LATE_ROWS_SCHEMA = "source_system string, source_file string, watermark timestamp, late_rows bigint"
RULE_METRIC = "batch_rules"


def deduplicate(stream: DataFrame, key: str, within_watermark: bool = False,
                exact: bool = False) -> DataFrame:
    """Keep the first row per key behind the watermark.

    The default uses Spark's native streaming deduplication (JVM state,
    RocksDB-capable); when differing copies of a key arrive in the same
    micro-batch it keeps one of them. ``exact=True`` keeps the least copy in
    survivor order instead (a Python stateful function, slower per batch).
    """
    if exact:
        return stream_dedup.first_seen(stream, key, WATERMARK_COLUMN, WATERMARK_DELAY,
                                       within_watermark, survivor_order(stream))
    watermarked = stream.withWatermark(WATERMARK_COLUMN, WATERMARK_DELAY)
    if within_watermark:
        return watermarked.dropDuplicatesWithinWatermark([key])
    return watermarked.dropDuplicates([key])


def curated_from_kept(kept: DataFrame, dataset: str) -> DataFrame:
    """Cleanse deduplicated rows, count rule failures per batch, drop failures."""
    rules = curate.RULES[dataset]
    cleansed = curate.CLEANSERS[dataset](kept)
    observed = cleansed.observe(RULE_METRIC, *quality.rule_count_columns(rules))
    return quality.expect_or_drop(observed, rules).select(*curate.COLUMNS[dataset])


@dataclass
class StreamRun:
    table_path: str
    reports: list


def run_dedup(stream: DataFrame, key: str, table_path: str, checkpoint: str,
              within_watermark: bool = False, exact: bool = False) -> StreamRun:
    """Deduplicate a replayed stream into an appended table; runs until input is exhausted."""
    kept = deduplicate(runner.observe_input(stream), key, within_watermark, exact)
    query = tables.append_stream(runner.observe_output(kept), table_path, checkpoint)
    return StreamRun(table_path, runner.batch_reports(runner.run_available(query)))


def run_curated(stream: DataFrame, dataset: str, table_path: str, checkpoint: str,
                exact: bool = False) -> StreamRun:
    """Deduplicate, cleanse and check a stream into the curated table of ``dataset``."""
    kept = deduplicate(runner.observe_input(stream), curate.KEYS[dataset], exact=exact)
    query = tables.append_stream(runner.observe_output(curated_from_kept(kept, dataset)),
                                 table_path, checkpoint)
    return StreamRun(table_path, runner.batch_reports(runner.run_available(query)))


def late_rows(run: StreamRun, source_system: str) -> list[tuple]:
    """Per input file with late rows: source, file, the batch's watermark and late rows.

    Valid when each micro-batch read one file (``maxFilesPerTrigger=1``).
    """
    return [(source_system, r.first_file, r.watermark, r.late_rows)
            for r in run.reports if r.late_rows]


def _replace_each_batch(table_path: str, finish):
    def write(batch: DataFrame, batch_id: int) -> None:
        tables.replace_table(finish(batch), table_path)
    return write


def run_risk_kpis(spark: SparkSession, curated_tx_table: str, merchants: DataFrame,
                  table_path: str, checkpoint: str) -> list:
    """Maintain risk_kpis from the curated transaction stream joined to current merchants.

    The streaming aggregate keeps one state row per merchant, channel,
    currency and day; each batch's complete result is scored, enriched by a
    stream-static left join and replaces the stored table.
    """
    tx = tables.stream_appended(spark, curated_tx_table)
    metrics = risk.merchant_daily_metrics(tx)

    def finish(batch: DataFrame) -> DataFrame:
        return risk.enrich_with_merchants(risk.with_rate_and_score(batch), merchants)

    query = (metrics.writeStream.outputMode("complete")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(_replace_each_batch(table_path, finish))
             .trigger(availableNow=True).start())
    return runner.run_available(query)


def run_channel_summary(spark: SparkSession, curated_tx_table: str, table_path: str,
                        checkpoint: str) -> list:
    """Maintain channel_summary from the curated transaction stream.

    A second one-hour watermark on ``_ingestion_date`` is declared; it is not
    a grouping key, so it evicts no state and drops no row.
    """
    tx = tables.stream_appended(spark, curated_tx_table).withWatermark(WATERMARK_COLUMN, WATERMARK_DELAY)
    grouped = (tx.groupBy("channel", F.col("transaction_date").alias("fecha"))
               .agg(*risk.channel_summary_aggregates()))
    query = (grouped.writeStream.outputMode("complete")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(_replace_each_batch(table_path, risk.finish_channel_summary))
             .trigger(availableNow=True).start())
    return runner.run_available(query)


# --- the whole medallion as chained streams ---------------------------------------------------

def _curated_transform(dataset: str):
    def curated(kept: DataFrame) -> DataFrame:
        cleansed = curate.CLEANSERS[dataset](kept)
        return quality.expect_or_drop(cleansed, curate.RULES[dataset]).select(*curate.COLUMNS[dataset])
    return curated


class StreamingMedallion:
    """Bronze, curated, quarantine and gold as chained streams with their own checkpoints.

    ``sources`` maps each dataset to a streaming DataFrame of its landed rows.
    Every stage resumes from its checkpoint, so calling ``run`` again after a
    stop continues where the previous run ended, without losing or repeating
    rows.
    """

    DATASETS = ("transactions", "merchants", "users")

    def __init__(self, spark: SparkSession, sources: dict[str, DataFrame], warehouse: str,
                 checkpoints: str, pipeline_name: str = "risk_streams"):
        self.spark = spark
        self.sources = sources
        self.warehouse = warehouse.rstrip("/")
        self.checkpoints = checkpoints.rstrip("/")
        self.pipeline_name = pipeline_name

    @property
    def event_log(self) -> str:
        return self.table("event_log")

    def _log(self, events: list[FlowEvent]) -> None:
        append_events(self.spark, self.event_log, self.pipeline_name, events)

    def _log_progress(self, flow: str, progresses) -> None:
        reports = runner.batch_reports(progresses)
        self._log([FlowEvent(flow, now(), r.output_rows if r.output_rows is not None else r.input_rows)
                   for r in reports])

    def table(self, name: str) -> str:
        return f"{self.warehouse}/{name}"

    def run_bronze(self, dataset: str, stop_after_batches: int | None = None) -> None:
        """Append the source stream to bronze; optionally stop it abruptly after some batches."""
        stream = runner.observe_input(self.sources[dataset])
        ckpt = f"{self.checkpoints}/bronze_{dataset}"
        if stop_after_batches is None:
            progresses = runner.run_available(
                tables.append_stream(stream, self.table(f"bronze_{dataset}"), ckpt))
            self._log_progress(f"bronze_{dataset}", progresses)
            return
        query = tables.append_stream(stream, self.table(f"bronze_{dataset}"), ckpt, available_now=False)
        while query.isActive:
            progress = query.lastProgress
            if progress and progress["batchId"] + 1 >= stop_after_batches:
                break
            query.awaitTermination(0.2)
        query.stop()
        self._log_progress(f"bronze_{dataset}", query.recentProgress)

    def run_curated(self, dataset: str) -> keyed.FirstSeenWriter:
        writer = keyed.FirstSeenWriter(curate.KEYS[dataset], self.table(f"silver_{dataset}"),
                                       f"{self.checkpoints}/silver_{dataset}_keys",
                                       _curated_transform(dataset))
        stream = tables.stream_appended(self.spark, self.table(f"bronze_{dataset}"))
        keyed.run_first_seen(stream, writer, f"{self.checkpoints}/silver_{dataset}")
        self._log([FlowEvent(f"silver_{dataset}", now(), b["rows"], b["dropped"]) for b in writer.batches])
        return writer

    def run_quarantine(self) -> None:
        from riskflow.operators import quarantine

        bronze = {ds: tables.stream_appended(self.spark, self.table(f"bronze_{ds}")) for ds in self.DATASETS}
        rejects = quarantine.quarantine_union(bronze["transactions"], bronze["users"], bronze["merchants"])
        progresses = runner.run_available(tables.append_stream(
            runner.observe_output(rejects), self.table("quarantine"), f"{self.checkpoints}/quarantine"))
        written = [(p.observedMetrics or {}).get(runner.OUTPUT_METRIC) for p in progresses if p.numInputRows]
        self._log([FlowEvent("silver_quarantine", now(), int(w["rows"])) for w in written if w is not None])

    def run_gold(self) -> None:
        merchants = tables.read_appended(self.spark, self.table("silver_merchants"))
        kpis = run_risk_kpis(self.spark, self.table("silver_transactions"), merchants,
                             self.table("risk_kpis"), f"{self.checkpoints}/risk_kpis")
        channels = run_channel_summary(self.spark, self.table("silver_transactions"),
                                       self.table("channel_summary"), f"{self.checkpoints}/channel_summary")
        for name, progresses in (("gold_risk_kpis", kpis), ("gold_channel_summary", channels)):
            self._log([FlowEvent(name, now(), int(p.numInputRows)) for p in progresses if p.numInputRows])

    def run_serving(self) -> None:
        """Anomalies from the stored KPI table, then the dimensions and the fact table."""
        from riskflow.plans import runs

        stored = tables.read_snapshot(self.spark, self.table("risk_kpis"))
        tables.replace_table(risk.anomalies(stored), self.table("anomalies"))
        runs.star_refresh(self.spark, self.warehouse)

    def serving_report(self) -> DataFrame:
        """Rows of the anomaly, dimension and fact tables."""
        names = ("anomalies", "dim_channel", "dim_date", "dim_merchant", "dim_user", "fact_transactions")
        rows = [(n, tables.row_count(self.spark, self.table(n)), 0) for n in names]
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint, late_rows bigint")

    def run(self) -> None:
        """Every stage over all available input, in order."""
        for ds in self.DATASETS:
            self.run_bronze(ds)
        for ds in self.DATASETS:
            self.run_curated(ds)
        self.run_quarantine()
        self.run_gold()

    def report(self) -> DataFrame:
        """Per streamed table: rows stored and rows dropped as late before it."""
        rows = []
        for ds in self.DATASETS:
            rows.append((f"bronze_{ds}", tables.read_appended(self.spark, self.table(f"bronze_{ds}")).count(), 0))
        for ds in self.DATASETS:
            late = keyed.read_late(self.spark, f"{self.checkpoints}/silver_{ds}_keys")
            n_late = late.agg(F.coalesce(F.sum("late_rows"), F.lit(0))).first()[0]
            rows.append((f"silver_{ds}", tables.read_appended(self.spark, self.table(f"silver_{ds}")).count(),
                         int(n_late)))
        rows.append(("quarantine", tables.read_appended(self.spark, self.table("quarantine")).count(), 0))
        for name in ("risk_kpis", "channel_summary"):
            rows.append((name, tables.row_count(self.spark, self.table(name)), 0))
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint, late_rows bigint")
