"""Damage found through Merkle trees against the records changed on purpose by the test."""

from pyspark.sql import functions as F

from riskflow.llm import warc


def test_finds_exactly_the_damaged_records(spark):
    rows = [(n, f"http://a.example/{n}", f"<p>{n}é</p>" * (1 + n % 400), 1) for n in range(2_500)] + [(7, "http://a.example/7", None, 1), (None, None, None, 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, offset int").repartition(5)
    records = warc.response_records(pages, "2024-01-01T00:00:00Z")
    ours = warc.manifest(records)
    assert warc.damage(ours, ours).count() == 0
    bad = [3, 999, 1000, 2_499]
    theirs = warc.manifest(records.withColumn("record", F.when(F.col("page_id").isin(bad), F.translate("record", "p", "q")).otherwise(F.col("record"))))
    found = warc.damage(ours, theirs).collect()
    assert sorted((r.page_id, r.found) for r in found) == [(n, "changed") for n in bad]
    cut = ours.where("archive < 2 or offset < 1000")
    assert {r.found for r in warc.damage(ours, cut).collect()} == {"missing"} and {r.found for r in warc.damage(cut, ours).collect()} == {"added"}
    assert warc.damage(ours.limit(0), ours.limit(0)).count() == 0


def test_moved_records_are_sound(spark):
    """The replica lost, shortened and gained records before its offsets were computed."""
    pages = spark.createDataFrame([(n, f"http://a.example/{n}", f"<p>{n}</p>" * (1 + n % 40)) for n in range(2_000)], "page_id long, url string, html string")
    records = warc.response_records(pages, "2024-01-01T00:00:00Z")
    gained = records.where("page_id = 1200").withColumn("page_id", F.lit(5_000).cast("long")).withColumn("record", F.lit("made up for the test"))
    theirs = records.where("page_id <> 5").withColumn("record", F.when(F.col("page_id") == 700, F.substring("record", 1, 90)).otherwise(F.col("record")))
    ours, theirs = warc.manifest(records), warc.manifest(theirs.union(gained))
    assert sorted((r.page_id, r.found) for r in warc.damage(ours, theirs).collect()) == [(5, "missing"), (700, "changed"), (5_000, "added")]


def test_records_are_warc(spark):
    pages = spark.createDataFrame([(1, "http://a.example/", "é")], "page_id long, url string, html string")
    head, block, rest = warc.response_records(pages, "2024-01-01T00:00:00Z").first().record.split("\r\n\r\n")
    assert head.startswith("WARC/1.1\r\nWARC-Type: response\r\n") and "Content-Length: 2" in head and (block, rest) == ("é", "")
