"""Literal edge cases of the cleansing functions, rates, scores, severities and masks."""

from __future__ import annotations

import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from riskflow.functions import cleanse, privacy
from riskflow.operators import dedup, risk


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_amount_keeps_digits_and_dots(spark):
    raw = ["$ 1,234.50", "-20.00", "0.005", "12,50", "1.234,56", "S/. 150", "1e3", "1234.56 USD",
           "N/A", "", "1.2.3", "S/. 150.00", "12345678901234567", None, "0.004"]
    want = ["1234.50", "20.00", "0.01", "1250.00", "1.23", "0.15", "13.00", "1234.56",
            None, None, None, None, None, None, "0.00"]
    got = _one(spark, cleanse.clean_amount, raw)
    assert got == [None if w is None else Decimal(w) for w in want]


def test_parse_mixed_dates_whole_text_only(spark):
    raw = ["04/07/2022", "2022-07-04", "31/02/2024", "2024-02-30", "5/3/2024", "2024-1-5",
           " 2024-01-15", "2024-01-15 10:22:00", "15-01-2024", "2024/01/15", "unknown", "", None,
           "29/02/2024"]
    want = [date(2022, 7, 4), date(2022, 7, 4)] + [None] * 11 + [date(2024, 2, 29)]
    assert _one(spark, cleanse.parse_mixed_dates, raw) == want


def test_dates_are_read_by_casts(spark):
    parsed = spark.createDataFrame([("04/07/2022",)], "v string").select(cleanse.parse_mixed_dates("v"))
    assert "gettimestamp" not in parsed._jdf.queryExecution().optimizedPlan().toString().lower()


def test_one_copy_is_kept_per_whole_key_after_sorting_by_its_digits(spark):
    rows = [("TX1", "b"), ("TX1", "a"), ("US1", "c"), ("x", "e"), ("x", "d"), ("y", "f"), (None, "h"), (None, "g"), ("TX12345678901", "i")]
    kept = dedup.keep_first(spark.createDataFrame(rows, "id string, source_file string"), "id")
    assert sorted(kept.collect(), key=lambda r: r.source_file) == [
        ("TX1", "a"), ("US1", "c"), ("x", "d"), ("y", "f"), (None, "g"), ("TX12345678901", "i")]
    sorts = re.findall(r"Sort \[(\w+)#", kept._jdf.queryExecution().sparkPlan().toString() + kept._jdf.queryExecution().executedPlan().toString())
    assert sorts and "id" not in sorts


def test_normalize_trims_spaces_only_and_is_idempotent(spark):
    raw = [" WEB ", "App", "\tpos", "Po s ", None]
    once = _one(spark, cleanse.lower_code, raw)
    assert once == ["web", "app", "\tpos", "po s", None]
    assert _one(spark, cleanse.lower_code, once) == once


def test_fill_reversal_reference(spark):
    df = spark.createDataFrame([(" Reversa", None), ("pago", None), ("reversa", ""), (None, None),
                                ("REVERSA", "TX1")], "t string, r string")
    got = [r[0] for r in df.select(cleanse.fill_reversal_reference(cleanse.lower_code("t"), "r")).collect()]
    assert got == ["SIN_REFERENCIA", None, "", None, "TX1"]


def test_standardize_country(spark):
    raw = ["Perú", " peru", "MEXICO", "méxico", "br", "Ecuador", "PE", "AR ", None, "Colombia", "chile"]
    want = ["PE", "PE", "MX", "MX", "BR", "ECUADOR", "PE", "AR", None, "CO", "CL"]
    assert _one(spark, cleanse.standardize_country, raw) == want


@pytest.mark.parametrize("reversals,total,rate", [(57, 800, 0.0713), (1, 3, 0.3333), (1, 20000, 0.0001),
                                                  (0, 5, 0.0), (3, 10, 0.3)])
def test_rate_is_rounded_half_up_exactly(spark, reversals, total, rate):
    df = spark.createDataFrame([(reversals, total)], "r long, n long")
    assert df.select(risk.rounded_rate("r", "n")).first()[0] == rate


@pytest.mark.parametrize("avg,basis,score", [("1000.00", 0, 5.0), ("1000.01", 0, 15.0),
                                             ("5000.00", 0, 15.0), ("5000.01", 0, 30.0),
                                             ("200.00", 713, 9.99), ("9000.00", 10000, 100.0)])
def test_score_tiers_and_rounding(spark, avg, basis, score):
    df = spark.createDataFrame([(Decimal(avg), basis)], "a decimal(22,6), b long")
    assert df.select(risk.score_from_basis("b", "a")).first()[0] == score


def test_severity_bands(spark):
    df = spark.createDataFrame([(1, 21), (1, 20), (3, 20), (3, 10), (1, 1)], "r long, n long")
    got = [r[0] for r in df.select(risk.severity(risk.rounded_rate("r", "n"))).collect()]
    assert got == ["NORMAL", "MEDIA", "ALTA", "CRITICA", "CRITICA"]


def test_mask_for_non_engineering_readers_even_null(spark):
    df = spark.createDataFrame([("555-1", ), (None, )], "phone string")
    masked = [r[0] for r in df.select(privacy.mask_pii("phone", {"riesgo"})).collect()]
    assert masked == [privacy.MASK, privacy.MASK]
    plain = [r[0] for r in df.select(privacy.mask_pii("phone", {"ingenieria", "riesgo"})).collect()]
    assert plain == ["555-1", None]


def test_trend_window_counts_days_not_rows(spark):
    # Made-up curated rows: one merchant active on 1, 2 and 9 January.
    rows = [("M1", date(2024, 1, 1), "reversa"), ("M1", date(2024, 1, 1), "pago"),
            ("M1", date(2024, 1, 2), "pago"), ("M1", date(2024, 1, 9), "reversa"),
            (None, date(2024, 1, 9), "reversa")]
    tx = spark.createDataFrame(rows, "merchant_id string, transaction_date date, transaction_type string")
    got = {(r.fecha.day, r.transactions_7d, r.reversas_7d, r.tasa_reversa_7d, r.cambio_tasa_7d)
           for r in risk.merchant_risk_trend(tx).collect()}
    assert got == {(1, 2, 1, 0.5, None), (2, 3, 1, 0.3333, -0.1667), (9, 1, 1, 1.0, 0.6667)}
