"""Fixity audit of WARC archives with Merkle trees.

Every record is hashed, hashes are combined over ordered offset ranges up to one
root per archive, and two replicas are compared from the roots down: only ranges
that differ are opened. A lost or shortened record moves all later ones, so the
records in those ranges are matched by what they are before where they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.llm.shared import saved

#: Bytes of archive that a node covers on each level above the records; the last level is the whole archive.
RANGES = (2 ** 20, 2 ** 26)
ARCHIVE_RECORDS = 1000


def response_records(pages: DataFrame, date: str) -> DataFrame:
    """Pages as WARC response records: ``archive``, ``sequence``, ``page_id`` and ``record``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    ``ARCHIVE_RECORDS`` ids in a row share an archive; null ids have one of their
    own, and null pages an empty block. ``date`` is the capture time in ISO format.
    """
    block = F.coalesce("html", F.lit(""))
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), F.lit("WARC-Type: response"), F.concat(F.lit("WARC-Target-URI: "), F.coalesce("url", F.lit(""))),
                         F.lit(f"WARC-Date: {date}"), F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
                         F.concat(F.lit("WARC-Block-Digest: sha256:"), F.sha2(block, 256)), F.lit("Content-Type: text/html"),
                         F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    return pages.select(F.coalesce(F.floor(F.col("page_id") / ARCHIVE_RECORDS), F.lit(-1)).alias("archive"), F.col("page_id").alias("sequence"),
                        "page_id", F.concat(header, F.lit("\r\n\r\n"), block, F.lit("\r\n\r\n")).alias("record"))


def manifest(records: DataFrame) -> DataFrame:
    """``archive``, ``offset``, ``length``, ``page_id`` and ``digest`` of each record, in order of ``sequence``."""
    rows = records.select("archive", "sequence", "page_id", F.octet_length("record").cast("long").alias("length"), F.sha2("record", 256).alias("digest"))
    before = Window.partitionBy("archive").orderBy("sequence", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("archive", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), "length", "page_id", "digest")


def node(level: int) -> Column:
    """Number of the range that holds a record on a level; 0 for the whole archive."""
    return F.floor(F.col("offset") / RANGES[level]) if level < len(RANGES) else F.lit(0).cast("long")


def tree(leaves: DataFrame) -> list[DataFrame]:
    """``archive``, ``range``, ``offset`` and ``digest`` of the nodes on each level above the records."""
    levels = []
    for level in range(len(RANGES) + 1):
        ordered = F.array_sort(F.collect_list(F.struct("offset", "digest")))
        below = levels[-1] if levels else leaves
        levels.append(below.groupBy("archive", node(level).alias("range")).agg(
            F.min("offset").alias("offset"), F.sha2(F.concat_ws("\n", ordered.offset.cast("array<string>"), ordered.digest), 256).alias("digest")))
    return levels


def paired(records: DataFrame, *keys: str) -> DataFrame:
    """Records of both replicas with equal ``keys``, the first with the first and so on, as ``a`` and ``b`` (null without a partner)."""
    copy = F.row_number().over(Window.partitionBy("ours", *keys).orderBy("offset")).alias("copy")
    record = F.struct(*records.columns)
    return records.select(*keys, copy, "ours", record.alias("record")).groupBy(*keys, "copy").agg(
        F.any_value(F.when(F.col("ours"), F.col("record")), F.lit(True)).alias("a"), F.any_value(F.when(~F.col("ours"), F.col("record")), F.lit(True)).alias("b")
    ).select("a", "b")


def apart(pairs: DataFrame) -> DataFrame:
    """The records of ``paired`` rows, one a row."""
    return pairs.select(F.inline(F.array_compact(F.array("a", "b"))))


def damage(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Records that differ between two replicas, each given by its ``manifest``.

    Returns ``archive``, ``offset``, ``length``, ``page_id``, ``digest``,
    ``other_digest`` and ``found``: changed, missing (in the second replica) or
    added. Offset and length are those of the first replica, or of the second for
    added records. A sound record that only moved is not damage. Records without
    an id are held to be the same if they start at the same offset. Nothing is
    returned for equal or empty replicas.
    """
    left, right = saved(ours, "manifest"), saved(theirs, "manifest")
    trees, suspect = list(zip(tree(left), tree(right))), None
    for level in reversed(range(len(trees))):
        a, b = trees[level]
        if suspect is not None:
            a, b = (side.withColumn("parent", node(level + 1)).join(suspect, ["archive", "parent"], "left_semi") for side in (a, b))
        same = ["archive", "range"]
        b = b.select(*same, F.col("digest").alias("other"))
        suspect = a.select(*same, "digest").join(b, same, "full").where(~F.col("digest").eqNullSafe(F.col("other")))
        suspect = saved(suspect.select("archive", F.col("range").alias("parent")), "suspect")
    a, b = (side.withColumn("parent", node(0)).join(suspect, ["archive", "parent"], "left_semi").drop("parent") for side in (left, right))
    records = a.withColumn("ours", F.lit(True)).union(b.withColumn("ours", F.lit(False)))
    both = F.col("a").isNotNull() & F.col("b").isNotNull()
    by_id = saved(paired(apart(paired(records, "archive", "page_id", "digest").where(~both)), "archive", "page_id"), "pairs")
    same = both & F.col("a.page_id").isNotNull()
    by_offset = saved(paired(apart(by_id.where(~same)), "archive", "offset"), "pairs")
    same_place = both & (F.col("a.page_id").isNull() | F.col("b.page_id").isNull())
    alone = apart(by_offset.where(~same_place)).select(F.struct("*").alias("r"))
    alone = alone.select(F.when(F.col("r.ours"), F.col("r")).alias("a"), F.when(~F.col("r.ours"), F.col("r")).alias("b"))
    found = F.when(F.col("a").isNull(), "added").when(F.col("b").isNull(), "missing").otherwise("changed")
    first = F.coalesce("a", "b")
    return by_id.where(same).union(by_offset.where(same_place)).union(alone).select(
        first.archive.alias("archive"), first.offset.alias("offset"), first.length.alias("length"), F.coalesce("a.page_id", "b.page_id").alias("page_id"),
        F.col("a.digest").alias("digest"), F.col("b.digest").alias("other_digest"), found.alias("found"))
