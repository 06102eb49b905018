"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

A fingerprint sets each bit that is set in over half of the hashes of a
document's word shingles. Fingerprints within the radius are found in blocks
that agree on all but a few bytes, and compared there bit-sliced: bit planes
are stored vertically, so one machine word advances 64 distances at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.llm.shared import components, saved
from riskflow.sources.landed import read_table

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
#: Fingerprints compared with each other at a time.
TILE = 1024


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint of a UTF-8 text; 0 when it is null or has no words.

    A-Z are lower-cased, words are split at ASCII white space, and repeated
    shingles count each time. A text of fewer words is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    last = ends[shingle_words - 1:] or ends[-1:]
    hashes = b"".join([xxhash.xxh64_digest(joined[a:b - 1], HASH_SEED) for a, b in zip([0, *ends], last)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (signed long) of every row."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py(), shingle_words) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(values, pa.int64())],
                ["doc_id", "text_hash", "fingerprint"])

    rows = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"),
                            F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, text_hash long, fingerprint long")


def within_radius(queries: np.ndarray, block: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (query, block row) of uint64 fingerprints at most ``radius`` bits apart.

    The block is held as 64 bit planes. Each plane is added to all distances by
    carry-save counters, one bitwise step for 64 distances; they start so high
    that a carry out of the top means "beyond the radius". Queries for which the
    whole block is beyond it are abandoned.
    """
    width = -(-len(block) // 64) * 64
    padded = np.zeros(width, np.uint64)
    padded[:len(block)] = block
    shifts = np.arange(64, dtype=np.uint64)[:, None]
    planes = np.packbits(((padded >> shifts) & np.uint64(1)).astype(np.uint8), axis=1).view(np.uint64)
    asked = np.where((queries >> shifts) & np.uint64(1), ~np.uint64(0), np.uint64(0))
    beyond = np.zeros(width, np.uint8)
    beyond[len(block):] = 1
    beyond = np.repeat(np.packbits(beyond).view(np.uint64)[None, :], len(queries), axis=0)
    size = (radius + 1).bit_length()
    start = 2 ** size - 1 - radius
    counters = [np.full_like(beyond, ~np.uint64(0) if start >> k & 1 else np.uint64(0)) for k in range(size)]
    alive = np.arange(len(queries))
    for plane in range(64):
        carry = planes[plane][None, :] ^ asked[plane, alive][:, None]
        for k, counter in enumerate(counters):
            counters[k], carry = counter ^ carry, counter & carry
        beyond |= carry
        if plane % 8 == 7:
            open_rows = (~beyond).any(axis=1)
            if not open_rows.all():
                alive, beyond = alive[open_rows], beyond[open_rows]
                counters = [counter[open_rows] for counter in counters]
                if not len(alive):
                    break
    found = np.unpackbits(np.ascontiguousarray(~beyond).view(np.uint8), axis=1) if len(alive) else np.zeros((0, width))
    row, column = np.nonzero(found)
    return alive[row], column


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest index reachable over the pairs (a, b)."""
    label = np.arange(n)
    while True:
        low, new = np.minimum(label[a], label[b]), label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def link_tile(values: np.ndarray, radius: int) -> pa.RecordBatch:
    """Edges from each fingerprint to the smallest one that it reaches among ``values``."""
    values = np.unique(values)
    pairs = [(a + i, b + j) for i in range(0, len(values), TILE) for j in range(i, len(values), TILE)
             for a, b in [within_radius(values[i:i + TILE], values[j:j + TILE], radius)]]
    label = smallest_reachable(len(values), *(np.concatenate(side) for side in zip(*pairs)))
    linked = label != np.arange(len(values))
    return pa.RecordBatch.from_arrays([pa.array(values[linked].view(np.int64)),
                                       pa.array(values[label[linked]].view(np.int64))], ["a", "b"])


def fingerprint_links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Edges (``a``, ``b``) that connect all ``fingerprint`` values within ``radius`` bits.

    Two values at most ``radius`` bits apart agree on all but ``radius`` of their
    eight bytes. Each value therefore joins one block for every choice of
    ``radius`` bytes to ignore; a block's values differ in those bytes only, so
    it holds at most 2^(8 * radius) of them, however many documents there are.
    Blocks with one value are dropped, small ones are compared together.
    """
    if not 0 <= radius <= 2:
        raise ValueError("radius must be 0, 1 or 2: blocks grow by 8 bits for each")
    ignored = [sum(0xFF << 8 * byte for byte in chosen) for chosen in combinations(range(8), radius)]
    masks = [int.from_bytes((~mask & 2 ** 64 - 1).to_bytes(8, "big"), "big", signed=True) for mask in ignored]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for values in batch["members"]:
                waiting.append(values.values.to_numpy(zero_copy_only=False).view(np.uint64))
                size += len(waiting[-1])
                if size >= TILE:
                    yield link_tile(np.concatenate(waiting), radius)
                    waiting, size = [], 0
        if waiting:
            yield link_tile(np.concatenate(waiting), radius)

    keys = F.explode(F.array(*(F.struct(F.lit(n).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("rest"))
                               for n, mask in enumerate(masks))))
    blocks = (distinct.select("fingerprint", keys.alias("key")).groupBy("key.choice", "key.rest")
              .agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1))
    return blocks.select("members").mapInArrow(run, "a long, b long")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Every row's ``doc_id``, ``text_hash``, ``fingerprint`` and ``group_id``.

    ``group_id`` is the smallest fingerprint reachable over links of at most
    ``radius`` differing bits. Null and empty texts have fingerprint 0 and are
    linked like any other; repeated rows stay repeated; other columns are ignored.
    """
    rows = saved(fingerprints(documents, shingle_words), "fingerprints")
    groups = components(fingerprint_links(rows.select("fingerprint").distinct(), radius))
    return rows.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "doc_id", "text_hash", "fingerprint", F.coalesce("component", "fingerprint").alias("group_id"))


def one_per_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The documents, all columns kept, with one row (the smallest ``doc_id``) of each near-duplicate group."""
    groups = near_duplicate_groups(documents, shingle_words, radius)
    kept = groups.groupBy("group_id").agg(F.min(F.struct("doc_id", "text_hash")).alias("row"))
    kept = kept.select(F.col("row.doc_id").alias("kept_id"), F.col("row.text_hash").alias("kept_hash"))
    # Rows travel as one column, so that their own columns may have any name.
    found = documents.select(F.struct("*").alias("row")).join(
        kept, F.col("row.doc_id").eqNullSafe(F.col("kept_id")) & (F.xxhash64("row.text") == F.col("kept_hash")), "left_semi")
    return found.select("row.*").dropDuplicates(["doc_id", "text"])


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every stored document.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest ``doc_id`` reachable (null where the whole group has no id).
    """
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    smallest = groups.groupBy("group_id").agg(F.min("doc_id").alias("component_id"))
    return groups.join(smallest, "group_id").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
