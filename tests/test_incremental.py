"""Gold tables refreshed by day, and records released from quarantine, against full rebuilds."""

from __future__ import annotations

from riskflow.operators import curate
from riskflow.plans import releases, runs
from riskflow.session import new_run_dir
from riskflow.sources import tables
from riskflow.sources.landed import read_landed
from tests.conftest import data_dir


def assert_same(got, want):
    got = got.select(*want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_second_release_adds_nothing(spark):
    root, warehouse = data_dir("odd"), new_run_dir(spark, "release-test")
    landed = {dataset: read_landed(spark, root, dataset) for dataset in runs.DATASETS}
    before = {dataset: runs.write_curated(raw, dataset, warehouse)[0][1] for dataset, raw in landed.items()}
    report = releases.release(spark, landed, warehouse)
    released = {r.fuente_origen: r["count"] for r in report.where("source_file IS NOT NULL").groupBy("fuente_origen").count().collect()}
    assert released["transactions"] > 0
    for _ in range(2):
        for dataset in runs.DATASETS:
            stored = tables.read_snapshot(spark, f"{warehouse}/silver_{dataset}")
            assert stored.count() == before[dataset] + released.get(dataset, 0) == stored.select(curate.KEYS[dataset]).distinct().count()
            assert curate.curate(landed[dataset], dataset).exceptAll(stored).count() == 0
        assert tables.read_snapshot(spark, f"{warehouse}/quarantine").count() == report.where("source_file IS NULL").count() > 0
        assert_same(releases.release(spark, landed, warehouse), report)


def test_rows_added_to_an_appended_table_reach_its_streams(spark):
    root = new_run_dir(spark, "added-test")
    spark.range(3).write.parquet(f"{root}/t/batch_id=0")
    seen = []

    def read():
        query = tables.stream_appended(spark, f"{root}/t").writeStream.foreachBatch(lambda batch, _: seen.extend(r.id for r in batch.collect()))
        query.trigger(availableNow=True).option("checkpointLocation", f"{root}/checkpoint").start().awaitTermination()

    read()
    tables.add_rows(spark.range(7, 9), f"{root}/t")
    tables.add_rows(spark.range(9, 10), f"{root}/t")
    read()
    assert sorted(seen) == [0, 1, 2, 7, 8, 9] and tables.read_appended(spark, f"{root}/t").count() == 6
