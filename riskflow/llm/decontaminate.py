"""Benchmark decontamination with a distributed positional inverted index.

The postings of every benchmark term in the training documents are stored. A
benchmark window is looked up from its rarest terms: their position lists,
shifted by each term's place in the item, are intersected, and only where they
meet is the text itself compared. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskflow.llm.shared import saved
from riskflow.sources.landed import read_table

WINDOW_WORDS = 13
#: Position lists intersected for a window before its text is compared.
LISTS = 2
#: An item's rarest terms that a proximity match needs.
NEAR_TERMS = 3
#: Words within which an item's rarest terms count as a proximity match.
NEAR_WORDS = 26
#: A document is contaminated when hit words make up at least one in this many.
HIT_SHARE = 20
#: Benchmark terms sent to every executor at most; more are joined by shuffling.
BROADCAST_TERMS = 1_000_000
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
KEY = ["doc_id", "text_hash"]


def words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, in order."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def lowered(text: Column) -> Column:
    """A-Z in lower case, every other character unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def keyed(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id"), F.xxhash64("text").alias("text_hash"), "text")


def small(df: DataFrame) -> DataFrame:
    """A stored table derived from the benchmark, broadcast if it has at most ``BROADCAST_TERMS`` rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_TERMS else df


def item_terms(benchmark: DataFrame) -> DataFrame:
    """``item`` (a hash), ``item_id``, ``n_places``, and per word its ``place``, ``word`` and case-folded ``term``."""
    items = benchmark.select("item_id", words(lowered(F.col("text"))).alias("item_words")).distinct()
    items = items.withColumn("item", F.xxhash64("item_id", "item_words"))
    return items.select("item", "item_id", F.size("item_words").alias("n_places"),
                        F.posexplode("item_words").alias("place", "word")).withColumn("term", F.lower("word"))


def positional_index(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings ``term_hash``, ``doc_id``, ``text_hash``, ``position`` of the given ``term`` values.

    Each document also has one posting of the empty term, at the position after
    its last word, so the index knows every document and its length.
    """
    terms = terms.select("term").union(documents.sparkSession.createDataFrame([("",)], "term string")).distinct()
    terms = small(saved(terms, "terms"))
    tokens = keyed(documents).select(*KEY, F.posexplode(F.array_append(words(F.col("text")), F.lit(""))).alias("position", "word"))
    found = tokens.join(terms, F.lower("word") == F.col("term"))
    return found.select(F.xxhash64("term").alias("term_hash"), *KEY, "position")


def rarest_terms(placed: DataFrame, index: DataFrame) -> DataFrame:
    """``placed`` item terms with ``n``, how often each occurs in the indexed documents."""
    counts = index.groupBy("term_hash").agg(F.count("*").alias("n"))
    return placed.withColumn("term_hash", F.xxhash64("term")).join(counts, "term_hash", "left").fillna(0, ["n"])


def phrase_candidates(placed: DataFrame, index: DataFrame, window_words: int) -> DataFrame:
    """Item windows whose rarest terms stand at the right distances in a document.

    Returns the document's key, ``item_id``, ``start`` (in the document) and
    ``phrase`` (the window's words).
    """
    length = F.least("n_places", F.lit(window_words))
    first = F.explode(F.sequence(F.greatest(F.lit(0), F.col("place") - length + 1),
                                 F.least(F.col("place"), F.col("n_places") - length)))
    by_rarity = Window.partitionBy("item", "first").orderBy("n", "place")
    lists = saved(placed.withColumn("first", first).withColumn("rank", F.row_number().over(by_rarity)), "windows")
    rare = F.when(F.col("rank") <= LISTS, F.col("place"))
    windows = lists.groupBy("item", "item_id", "first").agg(
        F.collect_set(rare).alias("needed"), F.min("n").alias("n"),
        F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w.word).alias("phrase"))
    windows = small(saved(windows.where("n > 0").withColumnRenamed("item", "of"), "phrases"))
    probes = small(saved(lists.where(F.col("rank") <= LISTS).select("item", "place", "term_hash").distinct(), "probes"))
    # Shifted by its place in the item, each term of one occurrence names the same origin.
    met = (index.join(probes, "term_hash")
           .groupBy(*KEY, "item", (F.col("position") - F.col("place")).alias("origin"))
           .agg(F.collect_set("place").alias("places")))
    met = met.join(windows, (F.col("item") == F.col("of")) & (F.size(F.array_except("needed", "places")) == 0))
    return met.select(*KEY, "item_id", (F.col("origin") + F.col("first")).alias("start"), "phrase").where("start >= 0")


def phrase_matches(documents: DataFrame, candidates: DataFrame) -> DataFrame:
    """Those candidates whose words are exactly the document's: key, ``item_id``, ``start``, ``length``."""
    wanted = candidates.groupBy(*KEY).agg(F.collect_set(F.struct("item_id", "start", "phrase")).alias("wanted"))
    wanted = wanted.withColumnsRenamed({"doc_id": "in_doc", "text_hash": "in_hash"})
    found = keyed(documents).join(wanted, F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("text_hash") == F.col("in_hash")))
    found = found.select(*KEY, words(lowered(F.col("text"))).alias("doc_words"), "wanted")
    found = found.select(*KEY, "doc_words", F.explode("wanted").alias("w"))
    found = found.where(F.slice("doc_words", F.col("w.start") + 1, F.size("w.phrase")) == F.col("w.phrase"))
    return found.select(*KEY, "w.item_id", "w.start", F.size("w.phrase").alias("length")).distinct()


def proximity_matches(placed: DataFrame, index: DataFrame, near_words: int = NEAR_WORDS) -> DataFrame:
    """Documents in which an item's rarest terms all occur within ``near_words`` words, in any order.

    Returns the document's key, ``item_id`` and ``span``, the fewest words that
    hold the item's ``NEAR_TERMS`` rarest distinct terms (all, if it has fewer).
    """
    terms = placed.groupBy("item", "item_id", "term_hash").agg(F.first("n").alias("n"))
    item = Window.partitionBy("item")
    terms = (terms.withColumn("rank", F.row_number().over(item.orderBy("n", "term_hash"))).where(F.col("rank") <= NEAR_TERMS)
             .withColumns({"needed": F.max("rank").over(item), "n": F.min("n").over(item)}).where("n > 0"))
    terms = small(saved(terms, "rare-terms"))
    upto = (Window.partitionBy(*KEY, "item").orderBy("position")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = [F.max(F.when(F.col("rank") == k, F.col("position"))).over(upto) for k in range(1, NEAR_TERMS + 1)]
    oldest = F.array_min(F.array(*(F.when(F.col("needed") < k, F.col("position")).otherwise(F.coalesce(seen, F.lit(-near_words)))
                                   for k, seen in enumerate(last, 1))))
    spans = index.join(terms, "term_hash").withColumn("span", F.col("position") - oldest + 1)
    return spans.where(F.col("span") <= near_words).groupBy(*KEY, "item_id").agg(F.min("span").alias("span"))


def contamination(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per document row with the benchmark phrases found in it.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored. Words are compared with A-Z in lower
    case. A window is ``window_words`` words of an item in a row, or a whole
    shorter item; items and texts that are null or have no words match nothing.
    Returns the key, ``n_words``, ``n_hit`` (words inside any occurrence of a
    window), ``items`` (ids found, sorted as strings; a null id hits words but is
    not listed), ``n_near`` (items with a proximity match) and ``contaminated``.
    """
    placed = item_terms(benchmark)
    index = saved(positional_index(documents, placed), "postings")
    placed = saved(rarest_terms(placed, index), "item-terms")
    matches = saved(phrase_matches(documents, phrase_candidates(placed, index, window_words)), "phrases")
    spans = matches.groupBy(*KEY, "start").agg(F.max(F.col("start") + F.col("length")).alias("stop"))
    before = Window.partitionBy(*KEY).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.lit(0), F.col("stop") - F.greatest("start", F.coalesce(F.max("stop").over(before), F.lit(0))))
    hits = spans.withColumn("covered", covered).groupBy(*KEY).agg(F.sum("covered").alias("n_hit"))
    items = matches.groupBy(*KEY).agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    near = proximity_matches(placed, index).groupBy(*KEY).agg(F.count("item_id").alias("n_near"))
    out = index.where(F.col("term_hash") == F.xxhash64(F.lit(""))).select(*KEY, F.col("position").cast("long").alias("n_words"))
    for part in (hits, items, near):
        part = part.withColumnsRenamed({"doc_id": "in_doc", "text_hash": "in_hash"})
        out = out.join(part, F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("text_hash") == F.col("in_hash")),
                       "left").drop("in_doc", "in_hash")
    out = out.withColumns({"n_hit": F.coalesce("n_hit", F.lit(0)).cast("long"), "n_near": F.coalesce("n_near", F.lit(0)),
                           "items": F.coalesce("items", F.array().cast("array<string>"))})
    return out.withColumn("contaminated", (F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words")))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark phrases in every stored document, one row each with a digest of the items found."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "n_near")


def clean_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns kept, without those that are contaminated."""
    bad = contamination(documents, benchmark).where("contaminated").select(
        F.col("doc_id").alias("bad_id"), F.col("text_hash").alias("bad_hash"))
    # Rows travel as one column, so that their own columns may have any name.
    return documents.select(F.struct("*").alias("row")).join(
        bad, F.col("row.doc_id").eqNullSafe(F.col("bad_id")) & (F.xxhash64("row.text") == F.col("bad_hash")), "left_anti").select("row.*")
