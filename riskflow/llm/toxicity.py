"""Toxicity scores from gradient-boosted trees over a few dense text features.

The lexicons are learned from labelled texts: words that many toxic documents
use and clean ones hardly do. The trees see how dense those words are, how near
they stand to a second-person word, and rates of capitals, punctuation and
obfuscated spelling. Isotonic regression on other labelled rows turns the trees'
votes into probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.llm.shared import saved
from riskflow.sources.landed import read_table

#: Labelled documents that the lexicons, the trees and the calibration are fitted on at most.
FIT_DOCUMENTS = 20_000
#: Least share of toxic documents that use a word of the core and of the wide lexicon.
CORE_SHARE, WIDE_SHARE = 0.05, 0.005
#: Times more frequent among toxic than among clean documents that such a word is.
LEXICON_ODDS = 20
#: Words between a lexicon word and a second-person word that make it personal.
NEAR = 6
TOXIC_SCORE = 0.7
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi vous votre ton ta tú ti usted ustedes vosotros".encode().split())
#: Characters often written for letters, and those letters.
LOOKALIKES = bytes.maketrans(b"013457@$!|", b"oieastasil")
#: ASCII punctuation separates words.
SPACED = bytes.maketrans(bytes(b for b in range(128) if not chr(b).isalnum()), b" " * 66)
DISGUISED = re.compile(rb"[a-z]+(?:[0-9@$!|*._-]+[a-z]+)+")


def plain_words(text: bytes) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return text.lower().translate(SPACED).split()


def features(text: bytes | None, core: frozenset[bytes], wide: frozenset[bytes]) -> list[float]:
    """Dense features of a UTF-8 text; all zero when it is null or empty."""
    text = text or b""
    words = plain_words(text)
    size, letters = max(1, len(words)), max(1, len(text))
    hits = [at for at, word in enumerate(words) if word in core]
    personal = sum(1 for at in hits if not SECOND_PERSON.isdisjoint(words[max(0, at - NEAR):at + NEAR + 1]))
    odd = DISGUISED.findall(text.lower())
    hidden = sum(1 for word in odd if word not in core and (word.translate(LOOKALIKES, b"*._-") in core))
    small = sum(map(len, re.findall(rb"[A-Z]+", text)))
    return [len(hits) / size, float(min(len(hits) + hidden, 5)), sum(1 for word in words if word in wide) / size,
            personal / size, hidden / size, len(odd) / size, small / letters,
            (text.count(b"!") + text.count(b"?")) / size, sum(map(text.count, (b"#", b"$", b"%", b"&", b"*"))) / size]


def feature_column(text: Column, core: list[str], wide: list[str]) -> Column:
    """The features of a text column as an ML vector, computed in Arrow batches."""
    core_words, wide_words = frozenset(w.encode() for w in core), frozenset(w.encode() for w in wide)

    @F.arrow_udf("array<double>")
    def dense(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py(), core_words, wide_words) for t in texts], pa.list_(pa.float64()))

    return array_to_vector(dense(text.cast("binary")))


def learn_lexicons(labelled: DataFrame) -> tuple[list[str], list[str]]:
    """Core and wide lexicon from rows of ``text`` and ``toxic``; their shares bound their sizes."""
    @F.arrow_udf("array<string>")
    def distinct_words(texts: pa.Array) -> pa.Array:
        return pa.array([sorted({w.decode(errors="ignore") for w in plain_words(t.as_py() or b"") if len(w) > 2}) for t in texts],
                        pa.list_(pa.string()))

    toxic, clean = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    counts = (labelled.select("toxic", F.explode(distinct_words(F.col("text").cast("binary"))).alias("word"))
              .groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")))
    telling = counts.where((F.col("bad") >= F.greatest(F.lit(2), F.lit(WIDE_SHARE * toxic)))
                           & (F.col("bad") * clean >= LEXICON_ODDS * toxic * (F.col("good") + 0.5)))
    # A text of bounded length adds few words, so a share of the toxic texts bounds the list.
    found = telling.orderBy(F.desc("bad"), "word").collect()
    return [r.word for r in found if r.bad >= CORE_SHARE * toxic], [r.word for r in found]


def fit(documents: DataFrame, labels: DataFrame) -> Callable[[Column], Callable[[DataFrame], DataFrame]]:
    """Learn from labelled documents; returns a function that adds a ``toxicity`` column for a text column.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); unknown labels and ids are
    left out and a document labelled twice counts as toxic if either row says
    so. At most about ``FIT_DOCUMENTS`` documents, picked by a hash of the id,
    are read. Four fifths grow the trees, the rest calibrate them. When only one
    class is labelled every score is that class's rate.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, FIT_DOCUMENTS / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = saved(documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id"), "labelled")
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(5))
    rate = rows.agg(F.avg("toxic")).first()[0] or 0.0
    if rate in (0.0, 1.0):
        return lambda text: lambda df: df.withColumn("toxicity", F.lit(float(rate)))
    core, wide = learn_lexicons(rows.where(fold > 0))
    data = saved(rows.select("toxic", fold.alias("fold"), vector_to_array(feature_column(F.col("text"), core, wide)).alias("values"))
                 .coalesce(4), "features").select("fold", F.col("toxic").cast("double").alias("label"),
                                                  array_to_vector("values").alias("features")).cache()
    growing = data.where("fold > 0")
    trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=1, maxBins=64).fit(growing)
    votes = vector_to_array("probability")[1]
    held = trees.transform(data if data.where("fold = 0").select("label").distinct().count() < 2 else data.where("fold = 0"))
    curve = IsotonicRegression(featuresCol="vote", predictionCol="toxicity").fit(
        held.select("label", votes.alias("vote")))
    data.unpersist()

    def scorer(text: Column) -> Callable[[DataFrame], DataFrame]:
        def score(df: DataFrame) -> DataFrame:
            voted = trees.transform(df.withColumn("features", feature_column(text, core, wide))).withColumn("vote", votes)
            return curve.transform(voted).drop("features", "rawPrediction", "probability", "prediction", "vote")
        return score
    return scorer


def scored(documents: DataFrame, learn_from: DataFrame, labels: DataFrame) -> DataFrame:
    """``row`` (all columns of a document) and ``toxicity``, a probability, for every document."""
    return fit(learn_from, labels)(F.col("row.text"))(documents.select(F.struct("*").alias("row")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every stored document, learned from two thirds of the labelled ones.

    ``held_out`` marks the third, by a checksum of the id, whose labels are never
    read. Null and empty texts are scored from features that are all zero.
    """
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")

    def held_out(doc_id: Column) -> Column:
        return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))

    scores = scored(documents.select("doc_id", "text"), documents, labels.where(~held_out(F.col("doc_id"))))
    return scores.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted"))


def civil_documents(documents: DataFrame, learn_from: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, all columns kept, whose toxicity is below ``TOXIC_SCORE``."""
    return scored(documents, learn_from, labels).where(F.col("toxicity") < TOXIC_SCORE).select("row.*")
