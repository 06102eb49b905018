"""Changes of users and past merchant ratings over small tables made for the tests."""

from datetime import datetime

from pyspark.sql import functions as F

from riskflow.operators import curate, history
from riskflow.sources.landed import read_landed
from tests.conftest import data_dir

USER = ("user_id string, full_name string, document_id string, email string, phone string, country string, segment string, "
        "registration_date string, _ingestion_date timestamp, source_file string, _source_system string")


def made_up_copy(user, day, email, name="Ana"):
    """A landed user record; the person is invented."""
    return (user, name, None, email, None, "PE", "vip", "2024-01-01", datetime(2024, 1, day), f"users_{day}.txt", "users")


def test_a_user_comes_changes_goes_and_returns(spark):
    rows = [made_up_copy("U1", 1, "a@example.com"), made_up_copy("U1", 1, "a@example.com"),
            made_up_copy("U1", 2, " A@example.com"),  # the same once cleansed
            made_up_copy("U1", 3, "b@example.com"), made_up_copy("U1", 4, None), made_up_copy("U1", 5, None),
            made_up_copy("U1", 6, "b@example.com"), made_up_copy("U2", 2, None), made_up_copy(None, 1, "c@example.com")]
    feed = history.user_changes(spark.createDataFrame(rows, USER)).collect()
    assert sorted((r._commit_timestamp.day, r._change_type, r.email) for r in feed) == [
        (1, "insert", "a@example.com"), (3, "update_postimage", "b@example.com"), (3, "update_preimage", "a@example.com"),
        (4, "delete", "b@example.com"), (6, "insert", "b@example.com")]


def test_applying_the_feed_gives_the_newest_users(spark):
    raw = read_landed(spark, data_dir("odd"), "users")
    columns, held = curate.SILVER_USER_COLUMNS[:-1], {}
    # Removals before additions within one moment.
    for r in history.user_changes(raw).orderBy("_commit_timestamp", F.col("_change_type").isin("insert", "update_postimage")).collect():
        values = tuple(r[c] for c in columns)
        if r._change_type in ("insert", "update_postimage"):
            assert r.user_id not in held
            held[r.user_id] = values
        else:
            assert held.pop(r.user_id) == values
    assert set(held.values()) == {tuple(r) for r in curate.silver_users(raw, newest=True).select(*columns).collect()}


def test_later_ratings_leave_past_transactions_alone(spark):
    transactions = curate.silver_transactions(read_landed(spark, data_dir("odd"), "transactions"))
    merchants = read_landed(spark, data_dir("odd"), "merchants")
    later = merchants.dropDuplicates(["merchant_id"]).withColumns(
        {"_ingestion_date": F.lit(datetime(2030, 1, 1)), "risk_level": F.lit("rerated"), "merchant_name": F.lit("x")})
    before = history.merchant_risk_as_of(transactions, merchants)
    after = history.merchant_risk_as_of(transactions, merchants.union(later))
    assert before.count() == after.count() == transactions.count()
    assert before.drop("latest_risk_level").exceptAll(after.drop("latest_risk_level")).isEmpty()
    assert not after.where("latest_risk_level = 'rerated'").isEmpty()


def test_every_landed_record_is_accounted_for(spark):
    for dataset in ("transactions", "merchants", "users"):
        raw = read_landed(spark, data_dir("odd"), dataset)
        total = history.account_by_file(raw, dataset).agg(*(F.sum(f"{c}_rows").alias(c) for c in ("landed", "curated", "quarantined", "repeated", "lost"))).first()
        assert total.landed == raw.count() == total.curated + total.quarantined + total.repeated + total.lost
        assert total.curated == curate.curate(raw, dataset).count() and min(total) >= 0
