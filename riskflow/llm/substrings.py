"""Exact repeated passages across documents, found from fixed-block anchors.

Any repeat of 50 words contains a whole block of 25 words that starts at a
multiple of 25 in one of its documents. Those non-overlapping blocks are the
index, and every rolling 25-word window of every document probes it. Only
around hits are the 50-word windows compared, and runs of repeated windows give
the maximal repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.llm.shared import saved
from riskflow.sources.landed import read_table

WINDOW_WORDS = 50
#: Bits of the table that tells every executor which blocks are repeated. When it
#: fills up at very large inputs more windows are compared; none is missed.
FILTER_BITS = 2 ** 28
#: Text bytes whose probes meet in one slice of the index.
SLICE_BYTES = 8_000_000
#: Probes that a task holds before it passes them on.
HELD = 2_000_000
#: Bits of the table that tells which documents lose words; when it fills up more texts are read, none is missed.
TOUCHED_BITS = 2 ** 26
MULTIPLIER = 0x9E3779B97F4A7C15


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join([xxhash.xxh64_digest(word) for word in words]), ">u8").astype(np.uint64)


def rolling(hashes: np.ndarray, length: int) -> np.ndarray:
    """Polynomial hash of each run of ``length`` words, from those of half the length."""
    if length == 1 or len(hashes) < length:
        return hashes[:max(0, len(hashes) - length + 1)]
    half = length // 2
    short = rolling(hashes, half)
    both = short[:len(short) - half] * np.uint64(pow(MULTIPLIER, half, 2 ** 64)) + short[half:]
    if length % 2:
        both = both[:len(hashes) - length + 1] * np.uint64(MULTIPLIER) + hashes[length - 1:]
    return both


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread polynomial hashes evenly over 64 bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def repeated_blocks(documents: DataFrame, block: int, slice_bits: int) -> np.ndarray:
    """Bit table of the indexed blocks that some other rolling window equals.

    Probes travel as 32-bit values: within a slice of the index, 30 bits of the
    hash, whether the window is an indexed block, and whether it was seen twice.
    Tasks send each value once, so a passage in every document stays small.
    """
    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def passed_on(parts: list[np.ndarray]) -> pa.RecordBatch:
            values, n = np.unique(np.concatenate([*parts, np.empty(0, np.uint64)]), return_counts=True)
            # The lowest bit of ``parts`` marks blocks: a window and a block with one hash are neighbours now.
            start = np.flatnonzero(np.concatenate([[True], values[1:] >> np.uint64(1) != values[:-1] >> np.uint64(1)])[:len(values)])
            is_block = np.bitwise_or.reduceat(values & np.uint64(1), start) if len(start) else values
            twice = np.add.reduceat(n, start) > 1 if len(start) else n
            rest = values[start] >> np.uint64(1)
            number = (rest >> np.uint64(30)).astype(np.int64)
            sent = ((rest & np.uint64(2 ** 30 - 1)) << np.uint64(2) | is_block << np.uint64(1) | twice.astype(np.uint64)).astype("<u4")
            cut = np.flatnonzero(np.diff(number)) + 1
            groups = np.split(sent, cut) if len(sent) else []
            return pa.RecordBatch.from_arrays(
                [pa.array(number[np.concatenate([[0], cut])] if groups else number, pa.int64()),
                 pa.array([g.tobytes() for g in groups], pa.binary())], ["slice", "probes"])

        parts, size = [], 0
        for batch in batches:
            for text in batch["text"]:
                keys = mixed(rolling(word_hashes((text.as_py() or b"").split()), block)) >> np.uint64(34 - slice_bits) << np.uint64(1)
                keys[::block] |= np.uint64(1)
                parts.append(keys)
                size += len(keys)
                if size > HELD:
                    yield passed_on(parts)
                    parts, size = [], 0
        yield passed_on(parts)

    bits = FILTER_BITS >> slice_bits

    def meet(group: pa.Table) -> pa.Table:
        probes = np.concatenate([np.frombuffer(p.as_py(), "<u4") for p in group["probes"]])
        probes.sort()
        start = np.flatnonzero(np.concatenate([[True], probes[1:] >> 2 != probes[:-1] >> 2]))
        flags = np.bitwise_or.reduceat(probes & 3, start)
        found = (flags & 2 > 0) & ((flags & 1 > 0) | (np.diff(np.append(start, len(probes))) > 1))
        table = np.zeros(bits, np.uint8)
        table[(probes[start[found]] >> 2) % bits] = 1
        return pa.table({"slice": group["slice"][:1], "bits": pa.array([np.packbits(table).tobytes()], pa.binary())})

    parts = documents.select(F.col("text").cast("binary").alias("text")).mapInArrow(probe, "slice long, probes binary")
    table = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts.groupBy("slice").applyInArrow(meet, "slice long, bits binary").toLocalIterator():
        table[row.slice * bits // 8:(row.slice + 1) * bits // 8] = np.frombuffer(row.bits, np.uint8)
    return table


def keyed(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``order``, ``text_hash`` and the text's bytes; rows without an id come last."""
    doc_id = F.col("doc_id").cast("long")
    return documents.select(doc_id.alias("doc_id"), F.coalesce(doc_id, F.lit(2 ** 63 - 1)).alias("order"), F.xxhash64("text").alias("text_hash"),
                            F.col("text").cast("binary").alias("text"))


def candidate_windows(documents: DataFrame, window: int) -> DataFrame:
    """One row per document with the hashes of those windows that hold a repeated block.

    Returns ``number`` (unique per row), ``doc_id``, ``order`` (``doc_id``, or the
    largest number for none), ``text_hash``, ``n_words``, ``kept_sha256`` of all
    words, the windows' ``hashes`` and ``steps``, the words from one to the next.
    """
    block = window // 2
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slice_bits = min(20, (size // SLICE_BYTES).bit_length())
    bits = FILTER_BITS >> slice_bits
    sent = documents.sparkSession.sparkContext.broadcast(repeated_blocks(documents, block, slice_bits))

    def look(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, number = sent.value, TaskContext.get().partitionId() << 40
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = (text.as_py() or b"").split()
                hashes = word_hashes(words)
                keys = mixed(rolling(hashes, block)) >> np.uint64(34 - slice_bits)
                at = (keys >> np.uint64(30)) * np.uint64(bits) + (keys & np.uint64(2 ** 30 - 1)) % np.uint64(bits)
                hit = np.concatenate([[0], np.cumsum(table[at >> np.uint64(3)] >> (np.uint8(7) - (at & np.uint64(7)).astype(np.uint8)) & 1)])
                whole = mixed(rolling(hashes, window))
                starts = np.flatnonzero(hit[window - block + 1:] > hit[:len(whole)]) if len(whole) else whole
                rows.append((len(words), hashlib.sha256(b" ".join(words)).hexdigest(),
                             np.diff(starts, prepend=starts.dtype.type(0)), whole[starts.astype(np.int64)].view(np.int64)))
            n, sha, steps, whole = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(number, number + len(n)), pa.int64()), batch["doc_id"], batch["order"], batch["text_hash"], pa.array(n, pa.int64()),
                 pa.array(sha, pa.string()), pa.array(steps, pa.list_(pa.int32())), pa.array(whole, pa.list_(pa.int64()))],
                ["number", "doc_id", "order", "text_hash", "n_words", "kept_sha256", "steps", "hashes"])
            number += len(n)

    rows = keyed(documents).select("doc_id", "order", "text_hash", "text")
    return saved(rows.mapInArrow(look, "number long, doc_id long, order long, text_hash long, n_words long, kept_sha256 string, "
                                       "steps array<int>, hashes array<long>"), "windows")


def repeated_windows(candidates: DataFrame) -> DataFrame:
    """``number`` and ``repeats``, which of its windows also start in a document with a smaller id."""
    windows = candidates.select("number", "order", F.posexplode("hashes").alias("at", "hash"))
    # Partial minima keep a window shared by very many documents small; the join can split it.
    first = windows.groupBy("hash").agg(F.min("order").alias("first"))
    later = windows.join(first, "hash").where(F.col("order") > F.col("first"))
    return saved(later.groupBy("number").agg(F.collect_list("at").alias("repeats")), "repeats")


def touched_texts(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """``order``, ``text_hash`` and ``text`` of the documents in ``keys``, and of few others, once each.

    A bit table of fixed size says which texts to read on, so the others are not shuffled.
    """
    bit = F.pmod("text_hash", F.lit(TOUCHED_BITS)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    table = np.zeros((TOUCHED_BITS // 2 ** 15, 2 ** 12), np.uint8)
    for row in parts:
        table[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    sent = documents.sparkSession.sparkContext.broadcast(table.ravel())

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sent.value
        for batch in batches:
            at = batch["text_hash"].to_numpy() % TOUCHED_BITS
            yield batch.filter(pa.array((table[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)))

    return keyed(documents).select("order", "text_hash", "text").mapInArrow(choose, "order long, text_hash long, text binary").dropDuplicates(
        ["order", "text_hash"])


def without_repeats(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove passages of ``window`` words or more that also stand in a document with a smaller id.

    Every word covered by a window whose words also start in such a document
    goes; windows are judged on the input. Words are split at ASCII white space.
    Returns per row ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` (of the
    kept words joined by one space), ``text`` (those words; null where nothing is
    removed) and ``spans`` (start and end word of each removed passage). Null
    texts have no words; a row without an id comes after all others; equal ids
    do not remove each other's words.
    """
    candidates = candidate_windows(documents, window)
    repeats = candidates.select("number", "order", "text_hash", "steps").join(repeated_windows(candidates), "number")
    found = touched_texts(documents, repeats).join(repeats, ["order", "text_hash"]).select("number", "text", "steps", "repeats")

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, steps, repeats in zip(batch["text"], batch["steps"], batch["repeats"]):
                words, starts = text.as_py().split(), np.cumsum(steps.values.to_numpy())[repeats.values.to_numpy()]
                edge = np.zeros(len(words) + 1, np.int64)
                np.add.at(edge, starts, 1)
                np.add.at(edge, starts + window, -1)
                gone = np.cumsum(edge)[:-1] > 0
                turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                kept = b" ".join([word for word, out in zip(words, gone.tolist()) if not out])
                rows.append((int(gone.sum()), hashlib.sha256(kept).hexdigest(), kept, turns.reshape(-1, 2).tolist()))
            n, sha, kept, spans = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch["number"], pa.array(n, pa.int64()), pa.array(sha, pa.string()), pa.array(kept, pa.binary()),
                 pa.array(spans, pa.list_(pa.list_(pa.int32())))], ["number", "n_removed", "new_sha256", "kept", "spans"])

    changed = found.mapInArrow(remove, "number long, n_removed long, new_sha256 string, kept binary, spans array<array<int>>")
    return candidates.select("number", "doc_id", "n_words", "kept_sha256").join(changed, "number", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("new_sha256", "kept_sha256").alias("kept_sha256"), F.col("kept").cast("string").alias("text"), "spans")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every stored document because an earlier one has the same passage."""
    return without_repeats(read_table(spark, folder, "documents")).select("doc_id", "n_words", "n_removed", "kept_sha256")
