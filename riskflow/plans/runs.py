"""Batch runs that write the medallion tables and report what they wrote.

Each run writes its tables to a warehouse folder (replaced tables are
published atomically, see ``sources.tables``) and returns one row per table
with its stored row count. Quality-rule counts are recorded while the curated
tables are written, with ``DataFrame.observe``, so no second pass is needed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskflow.operators import curate, monitor, quality, quarantine, risk, star
from riskflow.session import new_run_dir
from riskflow.sources import files, tables
from riskflow.sources.descriptors import active_sources, resolve, with_landing_root
from riskflow.sources.landed import read_landed, read_table

DATASETS = ("transactions", "merchants", "users")

COUNT_SCHEMA = "table_name string, row_count bigint"
METRICS_SCHEMA = ("dataset string, rule string, input_records bigint, failed_records bigint, "
                  "dropped_records bigint, output_records bigint")


def _path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def run_clock(spark: SparkSession) -> datetime:
    """One processing time for every row a run stamps."""
    return spark.sql("SELECT current_timestamp() AS t").first().t


def counts_frame(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, COUNT_SCHEMA)


def write_replaced(df: DataFrame, warehouse: str, name: str) -> tuple[str, int]:
    path = _path(warehouse, name)
    tables.replace_table(df, path)
    return name, tables.row_count(df.sparkSession, path)


# --- bronze ------------------------------------------------------------------------------

def bronze_run(spark: SparkSession, descriptors: DataFrame, bronze_root: str, checkpoint_root: str,
               landing_root: str | None = None,
               max_files_per_trigger: int | None = None) -> list[files.IngestResult]:
    """Ingest every active source's unseen landing files into ``bronze_<source>``.

    All descriptors are validated first, so an unsupported active format
    fails the run before anything is written; inactive sources are never read.
    Files refused for a changed header fail the run after all sources were loaded.
    """
    sources = [with_landing_root(s, landing_root) for s in active_sources(descriptors)]
    results = [files.ingest(spark, s, bronze_root, checkpoint_root, max_files_per_trigger, fail_on_refused=False)
               for s in sources]
    refused = [r for r in results if r.newly_refused]
    if refused:
        raise files.SchemaDriftError(", ".join(r.source for r in refused),
                                     [f for r in refused for f in r.newly_refused], results)
    return results


def ingest_registered(spark: SparkSession, descriptors: DataFrame, bronze_root: str, checkpoint_root: str,
                      landing_root: str | None = None) -> DataFrame:
    """Ingest every active source (see ``bronze_run``); the active descriptors with resolved options."""
    bronze_run(spark, descriptors, bronze_root, checkpoint_root, landing_root)
    return resolve(descriptors)


def bronze_counts(spark: SparkSession, bronze_root: str, results) -> list[tuple[str, int]]:
    return [(f"bronze_{r.source}", tables.read_appended(spark, r.table_path).count())
            for r in results]


# --- silver ------------------------------------------------------------------------------

def write_curated(raw: DataFrame, dataset: str, warehouse: str, newest: bool = False):
    """Write one curated table; returns (name, rows) and the per-rule counts of the write."""
    rules = curate.RULES[dataset]
    deduped = curate.deduplicated(raw, dataset, newest)
    obs = Observation(f"rules_{dataset}")
    observed = deduped.observe(obs, *quality.rule_count_columns(rules))
    kept = quality.expect_or_drop(observed, rules).select(*curate.COLUMNS[dataset])
    written = write_replaced(kept, warehouse, f"silver_{dataset}")
    got = obs.get
    dropped = int(got["dropped"])
    metrics = [(dataset, r.name, int(got["input"]), int(got[f"fail_{i}"]), dropped,
                int(got["input"]) - dropped) for i, r in enumerate(rules)]
    return written, metrics


def silver_refresh(spark: SparkSession, bronze: dict[str, DataFrame], warehouse: str,
                   processed_at: datetime | None = None) -> tuple[list[tuple[str, int]], DataFrame]:
    """Curated tables, quarantine and rule metrics from the three bronze tables."""
    stamp = F.lit(processed_at or run_clock(spark)).cast("timestamp")
    counts, metrics = [], []
    for ds in DATASETS:
        written, m = write_curated(bronze[ds], ds, warehouse)
        counts.append(written)
        metrics.extend(m)
    q = quarantine.quarantine_union(bronze["transactions"], bronze["users"], bronze["merchants"], stamp)
    counts.append(write_replaced(q, warehouse, "quarantine"))
    metrics_df = spark.createDataFrame(metrics, METRICS_SCHEMA)
    tables.replace_table(metrics_df, _path(warehouse, "expectation_metrics"))
    return counts, metrics_df


# --- gold --------------------------------------------------------------------------------

def gold_refresh(spark: SparkSession, warehouse: str,
                 detected_at: datetime | None = None) -> list[tuple[str, int]]:
    """risk_kpis, then anomalies from the stored risk_kpis, then channel_summary."""
    tx = tables.read_current(spark, _path(warehouse, "silver_transactions"))
    merchants = tables.read_current(spark, _path(warehouse, "silver_merchants"))
    counts = [write_replaced(risk.risk_kpis(tx, merchants), warehouse, "risk_kpis")]
    stored = tables.read_snapshot(spark, _path(warehouse, "risk_kpis"))
    stamp = F.lit(detected_at or run_clock(spark)).cast("timestamp")
    counts.append(write_replaced(risk.anomalies(stored, detected_at=stamp), warehouse, "anomalies"))
    counts.append(write_replaced(risk.channel_summary(tx), warehouse, "channel_summary"))
    return counts


# --- star schema -------------------------------------------------------------------------

STAR_VIEWS = ("dim_channel", "dim_date", "dim_merchant", "dim_user", "fact_transactions")


def dimension_refresh(spark: SparkSession, warehouse: str) -> list[tuple[str, int]]:
    """The four dimensions from the stored curated tables."""
    tx, merchants, users = (tables.read_current(spark, _path(warehouse, f"silver_{ds}")) for ds in DATASETS)
    return [write_replaced(star.dim_channel(tx), warehouse, "dim_channel"), write_replaced(star.dim_date(spark), warehouse, "dim_date"),
            write_replaced(star.dim_merchant(merchants), warehouse, "dim_merchant"), write_replaced(star.dim_user(users), warehouse, "dim_user")]


def star_refresh(spark: SparkSession, warehouse: str) -> DataFrame:
    """Four dimensions, then the fact table, then the row counts of the five views."""
    dimension_refresh(spark, warehouse)
    tx = tables.read_current(spark, _path(warehouse, "silver_transactions"))
    kpis = tables.read_snapshot(spark, _path(warehouse, "risk_kpis"))
    write_replaced(star.fact_transactions(tx, kpis), warehouse, "fact_transactions")
    return star.model_row_counts({name: tables.read_snapshot(spark, _path(warehouse, name)) for name in STAR_VIEWS})


# --- monitoring --------------------------------------------------------------------------

REPORTS = ("layer_volume", "rejected_by_flow", "quarantine_summary", "daily_ingestion_trend",
           "run_health_score")
WIDGETS = ("rows_by_minute", "levels_by_status", "row_reports_by_message", "latest_event_time",
           "message_status_pairs")


def monitoring_refresh(spark: SparkSession, events: DataFrame, quarantine_rows: DataFrame,
                       warehouse: str) -> list[tuple[str, int]]:
    """Store the five monitoring reports; returns their row counts."""
    reports = {
        "layer_volume": monitor.layer_volume(events),
        "rejected_by_flow": monitor.rejected_by_flow(events),
        "quarantine_summary": monitor.quarantine_summary(quarantine_rows),
        "daily_ingestion_trend": monitor.daily_ingestion_trend(events),
        "run_health_score": monitor.run_health_score(events),
    }
    return [write_replaced(reports[name], warehouse, name) for name in REPORTS]


def dashboard_refresh(spark: SparkSession, events: DataFrame, warehouse: str) -> list[tuple[str, int]]:
    """Store the flow status feed, then each widget's result computed from the stored feed."""
    counts = [write_replaced(monitor.flow_status_feed(events), warehouse, "flow_status_feed")]
    feed = tables.read_snapshot(spark, _path(warehouse, "flow_status_feed"))
    widgets = {
        "rows_by_minute": monitor.rows_by_minute(feed),
        "levels_by_status": monitor.levels_by_status(feed),
        "row_reports_by_message": monitor.row_reports_by_message(feed),
        "latest_event_time": monitor.latest_event_time(feed),
        "message_status_pairs": monitor.message_status_pairs(feed),
    }
    counts += [write_replaced(widgets[name], warehouse, name) for name in WIDGETS]
    counts.append(write_replaced(monitor.event_log_counts(events), warehouse, "event_log_counts"))
    return counts


# --- jobs over the landed tables (each writes to a fresh run folder) ----------------------

def _landed(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {ds: read_landed(spark, root, ds) for ds in DATASETS}


def silver_refresh_run(spark: SparkSession, root: str) -> DataFrame:
    """One silver run over the landed tables as bronze; rows written per table."""
    warehouse = new_run_dir(spark, "silver-run")
    counts, _ = silver_refresh(spark, _landed(spark, root), warehouse)
    return counts_frame(spark, counts)


def gold_refresh_run(spark: SparkSession, root: str) -> DataFrame:
    """Curate, then one gold run; rows written per gold table."""
    warehouse = new_run_dir(spark, "gold-run")
    silver_refresh(spark, _landed(spark, root), warehouse)
    return counts_frame(spark, gold_refresh(spark, warehouse))


def star_schema_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Curate and build gold, then refresh the star schema; the five view counts."""
    warehouse = new_run_dir(spark, "star-run")
    silver_refresh(spark, _landed(spark, root), warehouse)
    gold_refresh(spark, warehouse)
    return star_refresh(spark, warehouse)


def monitoring_report(spark: SparkSession, root: str) -> DataFrame:
    """Store the monitoring reports over the event log and the quarantine rows."""
    warehouse = new_run_dir(spark, "monitoring-run")
    landed = _landed(spark, root)
    q = quarantine.quarantine_union(landed["transactions"], landed["users"], landed["merchants"])
    counts = monitoring_refresh(spark, read_table(spark, root, "run_events"), q, warehouse)
    return counts_frame(spark, counts)


def observability_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the dashboard datasets over the event log; rows per stored dataset."""
    warehouse = new_run_dir(spark, "dashboard-run")
    counts = dashboard_refresh(spark, read_table(spark, root, "run_events"), warehouse)
    return counts_frame(spark, counts)


def table_refresh_snapshot(spark: SparkSession, kpi_first: DataFrame, kpi_second: DataFrame,
                           table_path: str) -> DataFrame:
    """Store a first KPI version, replace it whole with a second; the stored table after."""
    tables.replace_table(kpi_first, table_path)
    tables.replace_table(kpi_second, table_path)
    return tables.read_snapshot(spark, table_path)


# --- reference SQL (DuckDB) ----------------------------------------------------------------

def _reference_sql():
    from riskflow.plans import gold, monitoring, sql

    def count_of(name: str, query: str) -> str:
        return f"SELECT '{name}' AS table_name, count(*)::BIGINT AS row_count FROM ({query})"

    tx_rejects = ("SELECT * FROM landed_transactions WHERE transaction_id IS NULL OR user_id IS NULL "
                  f"OR merchant_id IS NULL OR coalesce({sql.amount_sql('amount')} <= 0, false)")
    user_rejects = "SELECT * FROM landed_users WHERE user_id IS NULL OR email IS NULL"
    merchant_rejects = "SELECT * FROM landed_merchants WHERE merchant_id IS NULL OR merchant_name IS NULL"
    silver = "\nUNION ALL\n".join([
        count_of("silver_transactions", sql.silver_sql("transactions")),
        count_of("silver_merchants", sql.silver_sql("merchants")),
        count_of("silver_users", sql.silver_sql("users")),
        "SELECT 'quarantine', (SELECT count(*) FROM (" + tx_rejects + ")) + (SELECT count(*) FROM ("
        + user_rejects + ")) + (SELECT count(*) FROM (" + merchant_rejects + "))",
    ])
    gold_counts = "\nUNION ALL\n".join([
        count_of("risk_kpis", gold.RISK_KPIS_SQL),
        count_of("anomalies", f"SELECT * FROM ({gold.RISK_KPIS_SQL}) WHERE tasa_reversa >= 0.05"),
        count_of("channel_summary", f"SELECT DISTINCT channel, transaction_date FROM "
                                    f"({sql.silver_sql('transactions')})"),
    ])
    quarantine_groups = ("SELECT 1 FROM (" + tx_rejects + ") HAVING count(*) > 0 UNION ALL SELECT 1 FROM ("
                         + user_rejects + ") HAVING count(*) > 0 UNION ALL SELECT 1 FROM ("
                         + merchant_rejects + ") HAVING count(*) > 0")
    monitoring_counts = "\nUNION ALL\n".join([
        count_of("layer_volume", monitoring.LAYER_VOLUME_SQL),
        count_of("rejected_by_flow", monitoring.REJECTED_BY_FLOW_SQL),
        count_of("quarantine_summary", quarantine_groups),
        count_of("daily_ingestion_trend", monitoring.DAILY_INGESTION_TREND_SQL),
        "SELECT 'run_health_score', 1::BIGINT",
    ])
    dashboard_counts = "\nUNION ALL\n".join([
        count_of("flow_status_feed", monitoring.FLOW_STATUS_FEED_SQL),
        count_of("rows_by_minute", monitoring.ROWS_BY_MINUTE_SQL),
        count_of("levels_by_status", monitoring.LEVELS_BY_STATUS_SQL),
        count_of("row_reports_by_message", monitoring.ROW_REPORTS_BY_MESSAGE_SQL),
        count_of("latest_event_time", monitoring.LATEST_EVENT_TIME_SQL),
        count_of("message_status_pairs", monitoring.MESSAGE_STATUS_PAIRS_SQL),
        count_of("event_log_counts", monitoring.EVENT_LOG_COUNTS_SQL),
    ])
    registry = """
SELECT source_name, source_path, coalesce(lower(file_format), 'csv') AS file_format,
       coalesce(delimiter, CASE coalesce(lower(file_format), 'csv') WHEN 'csv' THEN ','
                                WHEN 'text' THEN '|' END) AS delimiter,
       coalesce(header, CASE WHEN coalesce(lower(file_format), 'csv') IN ('csv', 'text')
                             THEN true END) AS header,
       coalesce(multiline, CASE WHEN coalesce(lower(file_format), 'csv') = 'json'
                                THEN false END) AS multiline
FROM source_descriptors WHERE coalesce(active, false)"""
    return silver, gold_counts, gold.MODEL_ROW_COUNTS_SQL, monitoring_counts, dashboard_counts, registry


(SILVER_REFRESH_RUN_SQL, GOLD_REFRESH_RUN_SQL, STAR_SCHEMA_REFRESH_SQL, MONITORING_REPORT_SQL,
 OBSERVABILITY_DASHBOARD_SQL, INGEST_REGISTRY_SQL) = _reference_sql()
