"""The scheduled daily run: bronze → curated and quarantine → gold → star schema.

Every stage is incremental or idempotent, so a run can be retried or rerun:

* bronze streams take only landing files no earlier run took;
* curated and quarantine streams read bronze as a stream from their own
  checkpoints, so they take only bronze rows appended since their last run;
* gold tables and the fact table are stored by day, and only days with new
  transactions are rebuilt (see ``plans.incremental``);
* dimensions are replaced whole from the curated tables.

Stages run in a fixed order and a failing stage stops the later ones. Landing
files refused for a changed header are left out instead: the run brings every
table up to date with the others, and then fails naming them. The run
appends one progress event per flow and micro-batch to the job's event log
(the schema the monitoring reports read), also for what was written before a
failure. It holds a lock so only one run executes at a time, and is retried a
bounded number of times. A run that was killed stops renewing its lock, which
the next run then passes over.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riskflow.operators import curate, quality, quarantine
from riskflow.plans import incremental, runs
from riskflow.sources import fs, tables
from riskflow.sources.files import IngestResult, SchemaDriftError
from riskflow.streaming import keyed, runner
from riskflow.streaming.events import FlowEvent, append_events

APPENDED = ("bronze_transactions", "bronze_merchants", "bronze_users", "silver_transactions",
            "silver_merchants", "silver_users", "quarantine")
REPLACED = ("risk_kpis", "anomalies", "channel_summary", "dim_channel", "dim_date", "dim_merchant",
            "dim_user", "fact_transactions")
#: Seconds after which a run renews its lock, and after which a lock not renewed is void.
LOCK_RENEWAL = 60
LOCK_EXPIRY = 900


class RunInProgressError(RuntimeError):
    """Another run holds the job's lock."""


@dataclass
class DailyLayout:
    """Where a job keeps its tables, checkpoints and event log."""

    warehouse: str
    checkpoints: str
    landing_root: str | None = None
    pipeline_name: str = "risk_etl"

    def table(self, name: str) -> str:
        return f"{self.warehouse.rstrip('/')}/{name}"

    @property
    def event_log(self) -> str:
        return self.table("event_log")


@dataclass
class RunResult:
    """What a run did in all its attempts: rows per table, rows added, events, and what it took from the landing folders."""

    tables: dict[str, int] = field(default_factory=dict)
    added: dict[str, int] = field(default_factory=dict)
    events: list[FlowEvent] = field(default_factory=list)
    ingested: list[IngestResult] = field(default_factory=list)
    refused_files: list[str] = field(default_factory=list)


class RefusedFilesError(RuntimeError):
    """A run stored everything but landing files with a changed header; ``result`` says what."""

    def __init__(self, result: RunResult):
        self.result = result
        super().__init__(f"refused {len(result.refused_files)} file(s) with a changed header: " + ", ".join(result.refused_files))


def _curated_stage(spark: SparkSession, layout: DailyLayout, dataset: str, events: list[FlowEvent]) -> None:
    """Bronze rows appended since the last run → first copy per id → cleansed, checked rows.

    Batches stored before a failure are reported in ``events`` too.
    """
    def curated(kept: DataFrame) -> DataFrame:
        cleansed = curate.CLEANSERS[dataset](kept)
        return quality.expect_or_drop(cleansed, curate.RULES[dataset]).select(*curate.COLUMNS[dataset])

    writer = keyed.FirstSeenWriter(curate.KEYS[dataset], layout.table(f"silver_{dataset}"),
                                   f"{layout.checkpoints}/silver_{dataset}_keys", curated, by_arrival=True)
    stream = tables.stream_appended(spark, layout.table(f"bronze_{dataset}"))
    try:
        keyed.run_first_seen(stream, writer, f"{layout.checkpoints}/silver_{dataset}")
    finally:
        events += [FlowEvent(f"silver_{dataset}", datetime.now(), b["rows"], b["dropped"]) for b in writer.batches]


def _quarantine_stage(spark: SparkSession, layout: DailyLayout) -> list[FlowEvent]:
    bronze = {ds: tables.stream_appended(spark, layout.table(f"bronze_{ds}")) for ds in runs.DATASETS}
    rejects = quarantine.quarantine_union(bronze["transactions"], bronze["users"], bronze["merchants"])
    query = tables.append_stream(runner.observe_output(rejects), layout.table("quarantine"),
                                 f"{layout.checkpoints}/quarantine")
    progresses = runner.run_available(query)
    events = []
    for p in progresses:
        got = (p.observedMetrics or {}).get(runner.OUTPUT_METRIC)
        if got is not None and p.numInputRows:
            events.append(FlowEvent("silver_quarantine", datetime.now(), int(got["rows"])))
    return events


def _bronze_events(results: list[IngestResult]) -> list[FlowEvent]:
    return [FlowEvent(f"bronze_{r.source}", datetime.now(), b["rows"]) for r in results for b in r.batches]


def _append_events(spark: SparkSession, layout: DailyLayout, events: list[FlowEvent]) -> None:
    append_events(spark, layout.event_log, layout.pipeline_name, events)


def _counts(spark: SparkSession, layout: DailyLayout) -> dict[str, int]:
    found = {}
    for name in APPENDED:
        if fs.exists(spark, layout.table(name)):
            found[name] = tables.read_appended(spark, layout.table(name)).count()
    for name in REPLACED:
        if tables.current_version(spark, layout.table(name)):
            found[name] = tables.row_count(spark, layout.table(name))
    return found


def run_once(spark: SparkSession, descriptors: DataFrame, layout: DailyLayout, result: RunResult,
             max_files_per_trigger: int | None = None) -> None:
    """One attempt of a daily run, stages in order, added to ``result``; the first failing stage stops the rest."""
    events: list[FlowEvent] = []
    flow = "bronze_sources"
    try:
        try:
            loaded = runs.bronze_run(spark, descriptors, layout.warehouse, layout.checkpoints,
                                     layout.landing_root, max_files_per_trigger)
        except SchemaDriftError as err:
            loaded = err.results
            result.refused_files += err.files
            events.append(FlowEvent(flow, datetime.now(), 0, failed=True, error=str(err)))
        result.ingested += loaded
        events += _bronze_events(loaded)
        for ds in runs.DATASETS:
            flow = f"silver_{ds}"
            _curated_stage(spark, layout, ds, events)
        flow = "silver_quarantine"
        events += _quarantine_stage(spark, layout)
        flow = "gold_tables"
        events += [FlowEvent(f"gold_{name}", datetime.now(), n)
                   for name, n in incremental.refresh_gold(spark, layout.warehouse, layout.checkpoints)]
        flow = "gold_star_schema"
        runs.dimension_refresh(spark, layout.warehouse)
    except Exception as err:
        events.append(FlowEvent(flow, datetime.now(), 0, failed=True, error=str(err)))
        raise
    finally:
        _append_events(spark, layout, events)
        result.events += events


@contextmanager
def run_lock(spark: SparkSession, layout: DailyLayout) -> Iterator[None]:
    """Hold the job's lock, renewing it until the block ends.

    Locks that were not renewed for ``LOCK_EXPIRY`` seconds belong to killed runs:
    they stay where they are, and the next free name is taken.
    """
    fs.mkdirs(spark, layout.checkpoints)
    first = lock = f"{layout.checkpoints.rstrip('/')}/_run.lock"
    passed = 0
    while (renewed := fs.modified(spark, lock)) is not None:
        if time.time() - renewed < LOCK_EXPIRY:
            raise RunInProgressError(f"another run holds {lock}")
        passed += 1
        lock = f"{first}.{passed}"
    try:
        fs.write_text(spark, lock, datetime.now().isoformat())
    except Exception as err:
        raise RunInProgressError(f"another run holds {lock}") from err
    ended = threading.Event()

    def renew() -> None:
        while not ended.wait(LOCK_RENEWAL):
            try:
                fs.overwrite_text(spark, lock, datetime.now().isoformat())
            except Exception:  # the store may be away for a moment; the next renewal is soon enough
                continue

    renewal = threading.Thread(target=renew, daemon=True)
    renewal.start()
    try:
        yield
    finally:
        ended.set()
        renewal.join()
        fs.remove_file(spark, lock)


def daily_run(spark: SparkSession, descriptors: DataFrame, layout: DailyLayout, retries: int = 2,
              **options) -> RunResult:
    """Run under the job's lock, retrying a failed run at most ``retries`` times.

    Raises ``RefusedFilesError`` after a complete run that had to leave out
    landing files; trying again would not change them.
    """
    with run_lock(spark, layout):
        before = _counts(spark, layout)
        result = RunResult()
        for left in reversed(range(retries + 1)):
            try:
                run_once(spark, descriptors, layout, result, **options)
                break
            except Exception:
                if not left:
                    raise
        result.tables = _counts(spark, layout)
        result.added = {name: rows - before.get(name, 0) for name, rows in result.tables.items()}
        if result.refused_files:
            raise RefusedFilesError(result)
        return result


def table_rows(spark: SparkSession, result: RunResult) -> DataFrame:
    order = APPENDED + REPLACED
    rows = [(name, result.tables[name]) for name in order if name in result.tables]
    return spark.createDataFrame(rows, runs.COUNT_SCHEMA)
