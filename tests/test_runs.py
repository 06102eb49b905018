"""Run control of the daily job, and restart of a stream stopped mid-way.

Descriptors, landing rows and reader names here are made up for the test.
"""

from __future__ import annotations

import json
import os
import tempfile
import time
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskflow.plans import daily
from riskflow.sources import fs, tables

DESCRIPTOR_SCHEMA = ("source_name string, source_path string, file_format string, delimiter string, "
                     "header boolean, multiline boolean, active boolean")


def _layout(root: str) -> daily.DailyLayout:
    return daily.DailyLayout(f"{root}/warehouse", f"{root}/checkpoints", f"{root}/landing", "test_job")


def test_only_one_run_at_a_time(spark):
    root = tempfile.mkdtemp(prefix="daily-lock-")
    layout = _layout(root)
    fs.mkdirs(spark, layout.checkpoints)
    fs.write_text(spark, f"{layout.checkpoints}/_run.lock", "held by another run")
    desc = spark.createDataFrame([], DESCRIPTOR_SCHEMA)
    with pytest.raises(daily.RunInProgressError):
        daily.daily_run(spark, desc, layout)


def test_a_lock_that_is_no_longer_renewed_is_passed_over(spark, monkeypatch):
    layout = _layout(tempfile.mkdtemp(prefix="daily-stale-"))
    fs.mkdirs(spark, layout.checkpoints)
    stale = f"{layout.checkpoints}/_run.lock"
    fs.write_text(spark, stale, "held by a killed run")
    os.utime(stale, (1_700_000_000, 1_700_000_000))
    monkeypatch.setattr(daily, "LOCK_RENEWAL", 0.05)
    with daily.run_lock(spark, layout):
        with pytest.raises(daily.RunInProgressError), daily.run_lock(spark, layout):
            pass
        taken = fs.modified(spark, f"{stale}.1")
        time.sleep(0.5)
        assert fs.modified(spark, f"{stale}.1") > taken
    assert fs.exists(spark, stale) and not fs.exists(spark, f"{stale}.1")


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as file:
        file.write(text)


def test_a_refused_file_fails_the_run_after_everything_else_was_stored(spark):
    root = tempfile.mkdtemp(prefix="refused-")
    layout, land = _layout(root), f"{root}/landing"
    header = "transaction_id,user_id,merchant_id,channel,transaction_type,amount,currency,transaction_date,status,reference_id\n"
    row = "{},u1,m1,web,pago,{},USD,2024-01-0{},aprobado,\n"
    _write(f"{land}/transactions/a_1.csv", header + row.format("t1", 10, 1) + row.format("t2", 20, 2))
    _write(f"{land}/merchants/m_1.json", '[{"merchant_id": "m1", "merchant_name": "Uno", "category": "food", "country": "PE", '
                                         '"affiliation_date": "2023-01-01", "status": "active", "risk_level": "low"}]')
    _write(f"{land}/users/u_1.txt", "user_id|full_name|document_id|email|phone|country|segment|registration_date\nu1|Ana|1|a@example.org|5|PE|vip|2023-01-01\n")
    sources = spark.createDataFrame([("transactions", "/landing/transactions/", "csv", ",", True, None, True), ("merchants", "/landing/merchants/", "json", None, None, True, True),
                                     ("users", "/landing/users/", "text", "|", True, None, True)], DESCRIPTOR_SCHEMA)
    daily.daily_run(spark, sources, layout)

    _write(f"{land}/transactions/a_2.csv", header.replace("amount,currency", "currency,amount") + "t3,u1,m1,web,pago,USD,30,2024-01-02,aprobado,\n")
    _write(f"{land}/transactions/a_3.csv", header + row.format("t4", 40, 2))
    with pytest.raises(daily.RefusedFilesError, match="a_2.csv") as failure:
        daily.daily_run(spark, sources, layout)
    result = failure.value.result
    assert [os.path.basename(path) for path in result.refused_files] == ["a_2.csv"]
    assert result.added["bronze_transactions"] == result.added["silver_transactions"] == result.added["fact_transactions"] == 1
    assert result.tables["dim_user"] == 1 and result.added["risk_kpis"] == 0
    failed = [event for event in result.events if event.failed]
    assert len(failed) == 1 and "a_2.csv" in failed[0].error
    log = tables.read_appended(spark, layout.event_log)
    assert log.where("error LIKE '%a_2.csv%'").count() == 1

    again = daily.daily_run(spark, sources, layout)
    assert not any(again.added.values()) and not again.refused_files


def _landing(folder: str, files: int) -> None:
    os.makedirs(folder, exist_ok=True)
    for i in range(files):
        name = f"f_{i:03d}.csv"
        keys = [f"k{i}", f"k{i + 1}", None]
        table = pa.table({"transaction_id": keys, "amount": [str(i)] * 3,
                          "_ingestion_date": pa.array([datetime(2024, 1, 1, i % 24)] * 3, pa.timestamp("us", "UTC")),
                          "source_file": [name] * 3})
        path = os.path.join(folder, name + ".parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
