"""Prepare a training corpus: filter, deduplicate, decontaminate, redact and encode documents.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame that the next
one reads after it was stored. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskflow.llm import decontaminate, secrets, sentencepiece, simhash, toxicity
from riskflow.llm.shared import saved
from riskflow.sources.landed import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the toxicity model, learned from the stored labels, rejects."""
    return toxicity.civil_documents(docs, docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that contain passages of the stored benchmark."""
    return decontaminate.clean_documents(docs, read_table(spark, folder, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    return secrets.redacted(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document."""
    return sentencepiece.encode(docs, sentencepiece.default_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents, storing each stage's result for the next."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), "stage")
    return STAGES[-1][1](spark, docs, folder)
