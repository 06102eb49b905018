"""Laws of the jobs whose output carries run times or estimates."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from riskflow.plans import curated, gold, runs
from riskflow.sources.landed import read_landed
from tests.conftest import data_dir

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_anomalies_are_kpi_rows_above_the_lowest_band(spark, scale):
    root = data_dir(scale)
    kpis = gold.risk_kpis(spark, root)
    flagged = gold.anomalies(spark, root)
    assert flagged.count() == kpis.filter(F.col("tasa_reversa") >= 0.05).count()
    assert flagged.select("detected_at").distinct().count() <= 1
    floor = gold.anomalies_volume_floor(spark, root, 20)
    assert floor.filter(F.col("total_transactions") < 20).count() == 0
    assert floor.count() <= flagged.count()
    assert gold.anomalies_volume_floor(spark, root, 1).count() == flagged.count()


@pytest.mark.parametrize("scale", SCALES)
def test_channel_estimates_within_ten_percent(spark, scale):
    root = data_dir(scale)
    est = gold.channel_active_entities(spark, root).withColumnsRenamed(
        {"merchants_activos": "m", "usuarios_activos": "u"})
    exact = gold.channel_active_entities_exact(spark, root)
    joined = est.join(exact, [est.channel.eqNullSafe(exact.channel), est.fecha == exact.fecha])
    for e, x in (("m", "merchants_activos"), ("u", "usuarios_activos")):
        off = joined.filter(F.abs(F.col(e) - F.col(x)) > F.col(x) * 0.1).count()
        assert off == 0
    summary = gold.channel_summary(spark, root)
    assert summary.count() == exact.count()
    silver = curated.silver_transactions(spark, root).count()
    assert summary.agg(F.sum("total_transactions")).first()[0] == silver


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_union_is_the_three_reject_sets(spark, scale):
    root = data_dir(scale)
    union = curated.quarantine_union(spark, root)
    parts = [curated.quarantine_transactions(spark, root), curated.quarantine_users(spark, root),
             curated.quarantine_merchants(spark, root)]
    assert union.count() == sum(p.count() for p in parts)
    # Run times differ between the two, also inside the copies.
    same = ["fuente_origen", "motivo_rechazo", F.regexp_replace("registro_original", '"fecha_procesamiento":"[^"]*"', "")]
    rows = parts[0].union(parts[1]).union(parts[2]).select(*same)
    assert union.select(*same).exceptAll(rows).isEmpty() and rows.exceptAll(union.select(*same)).isEmpty()


def test_audited_rows_keep_their_values(spark):
    root = data_dir("odd")
    raw, audited = read_landed(spark, root, "merchants"), curated.audit_processing(spark, root).persist()
    kept = [name for name in raw.columns if name != "_source_system"]
    assert audited.select(*kept).exceptAll(raw.select(*kept)).isEmpty() and audited.count() == raw.count()
    added = audited.select(*(set(audited.columns) - set(kept))).distinct().collect()
    assert len(added) == 1 and "merchants_audit" in tuple(added[0]) and None not in tuple(added[0])


@pytest.mark.parametrize("scale", SCALES)
def test_envelope_json_is_the_raw_row(spark, scale):
    root = data_dir(scale)
    raw = read_landed(spark, root, "merchants")
    env = curated.quarantine_envelope(spark, root).collect()
    assert len(env) == raw.count()
    raw_rows = raw.withColumn("_ingestion_date", F.date_format(
        "_ingestion_date", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")).collect()
    want = sorted(json.dumps({k: v for k, v in r.asDict().items() if v is not None}, sort_keys=True)
                  for r in raw_rows)
    got = []
    for r in env:
        doc = json.loads(r.registro_original)
        assert doc.pop("motivo_rechazo") == "revisión manual"
        assert doc.pop("fuente_origen") == "merchants"
        doc.pop("fecha_procesamiento")
        got.append(json.dumps(doc, sort_keys=True))
    assert sorted(got) == want


@pytest.mark.parametrize("scale", SCALES)
def test_complete_quarantine_matches_rule_metrics(spark, scale):
    root = data_dir(scale)
    metrics = {r.dataset: r.dropped_records for r in curated.expectation_metrics(spark, root).collect()}
    complete = curated.quarantine_complete(spark, root).groupBy("fuente_origen").count().collect()
    got = {r.fuente_origen: r["count"] for r in complete}
    assert {k: v for k, v in metrics.items() if v} == got


@pytest.mark.parametrize("scale", SCALES)
def test_curated_keys_unique_and_scores_in_range(spark, scale):
    root = data_dir(scale)
    tx = curated.silver_transactions(spark, root)
    assert tx.count() == tx.select("transaction_id").distinct().count()
    kpis = gold.risk_kpis(spark, root)
    bad = kpis.filter((F.col("score_riesgo") < 5) | (F.col("score_riesgo") > 100)).count()
    assert bad == 0
    assert kpis.agg(F.sum("total_transactions")).first()[0] == tx.count()


def test_secured_users_never_show_raw_personal_values(spark):
    root = data_dir("sf0.001")
    raw = curated.silver_users(spark, root)
    risk_view = gold.secured_users(spark, root, "risk.analyst01")
    for c in ("full_name", "document_id", "email", "phone"):
        assert risk_view.filter(F.col(c) != "***MASKED***").count() == 0
    assert risk_view.count() == raw.count()
    assert gold.secured_users(spark, root, "audit.ext01").count() == 0
    assert gold.secured_users(spark, root, "nobody.at.all").count() == 0
    engineer = gold.secured_users(spark, root, "svc_etl_runner")
    assert engineer.exceptAll(raw).count() == 0


def test_silver_run_counts_match_rule_metrics(spark):
    root = data_dir("sf0.001")
    counts = dict(runs.silver_refresh_run(spark, root).collect())
    metrics = {r.dataset: r.output_records for r in curated.expectation_metrics(spark, root).collect()}
    for ds in ("transactions", "merchants", "users"):
        assert counts[f"silver_{ds}"] == metrics[ds]
