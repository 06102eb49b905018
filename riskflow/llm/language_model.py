"""Language-model scores from a weighted backoff automaton.

States are contexts. A word that was seen after a context follows an arc; any
other word hands over to the shorter context by a weighted failure arc. Every
word and every n-gram seen ``MIN_COUNT`` times or more counts, however large the
corpus is, so the automaton is a stored table and is never gathered.

An arc's weight is stored as its gain over the failure path. The weight of a
text's path is then the sum of the weights of the n-grams in it, which a join
looks up. Frequent n-grams are sent to every executor, so that no join key is hot.

Most n-grams occur once and have no arc. A first pass over short hashes marks
those that may occur twice in a bit table, and only these are counted and looked up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.llm.shared import Scratch
from riskflow.sources.landed import read_table

#: Occurrences that an n-gram of two or more words needs to have an arc; words need one.
MIN_COUNT = 2
#: Share of all tokens from which a word's weight is sent to every executor instead of joined (at most 1 / share words).
WORD_SHARE = 1e-6
#: The same for an n-gram of two or more words.
GRAM_SHARE = 3e-7
ORDER = 3
DISCOUNT = 0.5
#: The token after a text's last word; no word is empty. It is also the context of a first word.
END = b""
#: Distinct words, or n-grams, that a task holds at a time.
HELD = 1_000_000
#: Bits of the table that marks n-grams seen twice. When it fills up at very large inputs, more n-grams are counted; none is missed.
MARK_BITS = 2 ** 28
#: Text bytes whose n-grams meet in one slice of that table.
SLICE_BYTES = 8_000_000
#: Texts that are split into words at a time.
TEXTS = 500


def tokens(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, then the end token."""
    return [*(text or b"").lower().split(), END]


class WordKeys(dict):
    """64-bit key of each word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > HELD // 4:
            self.clear()
        key = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little", signed=True)
        return key


def turn(size: int) -> int:
    """Bits that a context's key is rotated by in n-grams of ``size`` words; it differs so that shared words don't cancel out."""
    return 19 * (size - 2) + 1


def gram_key(context: Column, shorter: Column, size: int) -> Column:
    """Key of an n-gram from those of the n-grams without its last and without its first word."""
    left = turn(size)
    return F.shiftleft(context, left).bitwiseOR(F.shiftrightunsigned(context, 64 - left)).bitwiseXOR(shorter)


def grams(texts: list[list[bytes]], keys: WordKeys, order: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each size up to ``order``: ``gram``, ``context``, ``shorter`` and the text's number for every n-gram.

    An n-gram may begin with the end token but not pass over one.
    """
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    gram = np.fromiter(map(keys.__getitem__, chain.from_iterable(texts)), np.int64, lengths.sum())
    text = np.repeat(np.arange(len(texts)), lengths)
    place = np.arange(len(gram)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    yield gram, np.zeros_like(gram), gram, text
    for size in range(2, order + 1):
        context, shorter, left = np.concatenate([[keys[END]], gram[:-1]]), gram, turn(size)
        high = context.view(np.uint64)
        gram = ((high << np.uint64(left)) | (high >> np.uint64(64 - left))).view(np.int64) ^ shorter
        whole = place >= size - 2
        yield gram[whole], context[whole], shorter[whole], text[whole]


@dataclass
class Marks:
    """Bit table of the n-grams of two or more words that may occur twice: one slice after the other."""

    table: np.ndarray
    slice_bits: int

    def has(self, gram: np.ndarray) -> np.ndarray:
        short = gram.view(np.uint64) >> np.uint64(34 - self.slice_bits)
        bits = np.uint64(MARK_BITS >> self.slice_bits)
        at = (short >> np.uint64(30)) * bits + (short & np.uint64(2 ** 30 - 1)) % bits
        return (self.table[at >> np.uint64(3)] >> (np.uint8(7) - (at & np.uint64(7)).astype(np.uint8)) & np.uint8(1)).astype(bool)


def mark_repeated(documents: DataFrame, order: int, scratch: Scratch) -> Marks:
    """Mark every n-gram of two or more words that all texts together have twice, and few others.

    N-grams travel as 32-bit values: within a slice, 30 bits of the key and
    whether the task saw it twice. Tasks send each once, so none is hot.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slice_bits = min(20, (size // SLICE_BYTES).bit_length())

    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def passed_on(parts: list[np.ndarray]) -> pa.RecordBatch:
            values, n = np.unique(np.concatenate(parts), return_counts=True)
            number = (values >> np.uint64(30)).astype(np.int64)
            sent = ((values & np.uint64(2 ** 30 - 1)) << np.uint64(1) | (n > 1).astype(np.uint64)).astype("<u4")
            start = np.flatnonzero(np.diff(number, prepend=-1))
            return pa.RecordBatch.from_arrays([pa.array(number[start]), pa.array([part.tobytes() for part in np.split(sent, start)[1:]], pa.binary())],
                                              ["slice", "probes"])

        keys, parts, n_held = WordKeys(), [], 0
        for batch in batches:
            for start in range(0, len(batch), TEXTS):
                texts = [tokens(text.as_py()) for text in batch["text"][start:start + TEXTS]]
                for gram, *_ in list(grams(texts, keys, order))[1:]:
                    parts.append(gram.view(np.uint64) >> np.uint64(34 - slice_bits))
                    n_held += len(gram)
                if n_held > 3 * HELD:
                    yield passed_on(parts)
                    parts, n_held = [], 0
        if n_held:
            yield passed_on(parts)

    bits = MARK_BITS >> slice_bits

    def meet(group: pa.Table) -> pa.Table:
        probes = np.concatenate([np.frombuffer(part.as_py(), "<u4") for part in group["probes"]])
        probes.sort()
        start = np.flatnonzero(np.diff(probes.astype(np.int64) >> 1, prepend=-1))
        twice = (np.diff(np.append(start, len(probes))) > 1) | (probes[start] & 1 > 0)
        table = np.zeros(bits, np.uint8)
        table[(probes[start[twice]] >> 1) % bits] = 1
        return pa.table({"slice": group["slice"][:1], "bits": pa.array([np.packbits(table).tobytes()], pa.binary())})

    parts = documents.select(F.col("text").cast("binary").alias("text")).mapInArrow(probe, "slice long, probes binary")
    table = np.zeros(MARK_BITS // 8, np.uint8)
    for row in scratch.keep(parts.groupBy("slice").applyInArrow(meet, "slice long, bits binary"), "marks").toLocalIterator():
        table[row.slice * bits // 8:(row.slice + 1) * bits // 8] = np.frombuffer(row.bits, np.uint8)
    scratch.drop("marks")
    return Marks(table, slice_bits)


def count_grams(documents: DataFrame, sizes: range, marks: Broadcast[Marks]) -> DataFrame:
    """``size``, ``context``, ``shorter`` and ``n`` of every word and every marked n-gram of some sizes; a word is its own ``shorter``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def passed_on(size: int, parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
            gram, context, shorter = map(np.concatenate, zip(*parts))
            _, first, n = np.unique(gram, return_index=True, return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(n), size, np.int32)), pa.array(context[first]), pa.array(shorter[first]),
                                               pa.array(n.astype(np.int64))], ["size", "context", "shorter", "n"])

        keys, held, n_held = WordKeys(), {size: [] for size in sizes}, 0
        for batch in batches:
            for start in range(0, len(batch), TEXTS):
                texts = [tokens(text.as_py()) for text in batch["text"][start:start + TEXTS]]
                for size, found in enumerate(grams(texts, keys, sizes[-1]), 1):
                    if size in held:
                        marked = marks.value.has(found[0]) if size > 1 else slice(None)
                        held[size].append(tuple(column[marked] for column in found[:3]))
                n_held += sum(map(len, texts))
                if n_held > HELD:
                    yield from map(passed_on, held.keys(), held.values())
                    held, n_held = {size: [] for size in sizes}, 0
        if n_held:
            yield from map(passed_on, held.keys(), held.values())

    parts = documents.select(F.col("text").cast("binary").alias("text")).mapInArrow(run, "size int, context long, shorter long, n long")
    return parts.groupBy("size", "context", "shorter").agg(F.sum("n").alias("n"))


@dataclass
class Model:
    """A fitted model: the totals, the stored ``weights`` and the ``marks`` of n-grams that may have one.

    ``weights`` has ``gram`` (its key), ``size``, ``n``, ``base`` (log10 of a word's count plus one, else 0)
    and ``gain``: what the n-gram adds to a text's log10 probability beyond its words' own.
    """

    weights: DataFrame
    n_tokens: int
    n_words: int
    order: int
    marks: Broadcast[Marks]

    def unseen(self) -> float:
        """Log10 probability of a word that the training texts don't have, from word counts alone."""
        return -float(np.log10(self.n_tokens + self.n_words + 1))


def fit(documents: DataFrame, order: int = ORDER) -> Model:
    """Learn from every row of ``documents`` (null texts count as empty), with absolute discounting."""
    scratch = Scratch(documents.sparkSession)
    marks = documents.sparkSession.sparkContext.broadcast(mark_repeated(documents, order, scratch))

    def counted(*sizes: int) -> DataFrame:
        found = count_grams(documents, range(sizes[0], sizes[-1] + 1), marks)
        return scratch.keep(found.where((F.col("size") == 1) | (F.col("n") >= MIN_COUNT)), f"counts{sizes[-1]}")

    # Larger n-grams are counted once the smaller ones are done with, so that the disk never holds all.
    counts = counted(1, 2) if order > 1 else counted(1)
    words = counts.where("size = 1")
    n_tokens, n_words = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    model = Model(counts, n_tokens, n_words, order, marks)
    base = F.log10(F.col("n") + 1)
    below = words.select(F.col("shorter").alias("gram"), "size", "n", base.alias("base"), (base + model.unseen()).alias("weight"), F.lit(0.0).alias("gain"))
    levels = []
    for size in range(2, order + 1):
        if size > 2:
            counts = counted(size)
        found = scratch.keep(counts.where(F.col("size") == size).join(below.select(F.col("gram").alias("shorter"), F.col("weight").alias("lower")), "shorter"),
                             "found")
        sums = found.groupBy("context").agg(F.sum(F.col("n") - DISCOUNT).alias("kept"), F.sum(F.pow(F.lit(10.0), "lower")).alias("taken"))
        left = F.log10(F.greatest(1 - F.col("kept") / F.col("seen"), F.lit(1e-9)) / F.greatest(1 - F.col("taken"), F.lit(1e-9)))
        contexts = scratch.keep(below.select(F.col("gram").alias("context"), F.col("n").alias("seen")).join(sums, "context").select(
            "context", "seen", left.alias("backoff")), "contexts")
        # A context's weight for handing over is a part of its own gain.
        levels.append(scratch.keep(below.join(contexts.select(F.col("context").alias("gram"), "backoff"), "gram", "left").select(
            "gram", "size", "n", "base", (F.col("gain") + F.coalesce("backoff", F.lit(0.0))).alias("gain")), f"weights{size - 1}"))
        weight = F.log10((F.col("n") - DISCOUNT) / F.col("seen"))
        arcs = found.join(contexts, "context").select(
            gram_key(F.col("context"), F.col("shorter"), size).alias("gram"), "size", "n", F.lit(0.0).alias("base"), weight.alias("weight"),
            (weight - F.col("backoff") - F.col("lower")).alias("gain"))
        below = scratch.keep(arcs if size < order else arcs.drop("weight"), f"arcs{size}")
        scratch.drop("found", "contexts", f"counts{size}", *([f"arcs{size - 1}"] if size > 2 else []))
    model.weights = reduce(DataFrame.union, levels, below.drop("weight"))
    return model


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Every row of ``documents`` as ``row``, with ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the text's log10 probability, ``base_score`` the same from word
    counts alone; ``n_known`` tokens occur in the training texts. Null and empty
    texts consist of the end token.
    """
    frequent = F.col("n") >= F.when(F.col("size") == 1, WORD_SHARE).otherwise(GRAM_SHARE) * model.n_tokens
    sent = model.weights.where(frequent).orderBy("gram").select("gram", "base", "gain").toArrow()
    sent = documents.sparkSession.sparkContext.broadcast([sent[name].to_numpy() for name in sent.column_names])
    order, marks, scratch = model.order, model.marks, Scratch(documents.sparkSession)
    rest_columns = [f"rest{size}" for size in range(1, order + 1)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (held, bases, gains), keys, number = sent.value, WordKeys(), TaskContext.get().partitionId() << 40
        for batch in batches:
            for start in range(0, len(batch), TEXTS):
                part = batch.slice(start, TEXTS)
                texts = [tokens(text.as_py()) for text in part["text"]]
                known, base, gain, rest = np.zeros(len(texts), np.int64), np.zeros(len(texts)), np.zeros(len(texts)), []
                for size, (gram, _, _, text) in enumerate(grams(texts, keys, order), 1):
                    at = np.minimum(np.searchsorted(held, gram), max(0, len(held) - 1))
                    hit = held[at] == gram if len(held) else np.zeros(len(gram), bool)
                    other = ~hit & marks.value.has(gram) if size > 1 else ~hit
                    ends = np.concatenate([[0], np.cumsum(np.bincount(text[other], minlength=len(texts)))]).astype(np.int32)
                    rest.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(gram[other])))
                    text, at = text[hit], at[hit]
                    known += np.bincount(text, minlength=len(texts)) * (size == 1)
                    base += np.bincount(text, bases[at], len(texts))
                    gain += np.bincount(text, gains[at], len(texts))
                yield pa.RecordBatch.from_arrays(
                    [part["row"], pa.array(range(number, number + len(texts)), pa.int64()), pa.array(map(len, texts), pa.int64()), pa.array(known),
                     pa.array(base), pa.array(gain), *rest], ["row", "number", "n_tokens", "known", "base", "gain", *rest_columns])
                number += len(texts)

    rows = documents.select(F.struct(*(c for c in documents.columns if c != "text")).alias("row"), F.col("text").cast("binary").alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    lists = ", ".join(f"{name} array<long>" for name in rest_columns)
    done = scratch.keep(rows.mapInArrow(run, f"row {kind}, number long, n_tokens long, known long, base double, gain double, {lists}"), "scored")
    sums = []
    for size, name in enumerate(rest_columns, 1):
        weights = model.weights.where(~frequent & (F.col("size") == size)).select("gram", "base", "gain")
        sums.append(scratch.keep(done.select("number", F.explode(name).alias("gram")).join(weights, "gram").groupBy("number").agg(
            F.count_if(F.lit(size == 1)).alias("known"), F.sum("base").alias("base"), F.sum("gain").alias("gain")), f"sums{size}"))
    more = reduce(DataFrame.union, sums).groupBy("number").agg(*(F.sum(name).alias(f"more_{name}") for name in ("known", "base", "gain")))
    base = F.col("n_tokens") * model.unseen() + F.col("base") + F.coalesce("more_base", F.lit(0.0))
    return done.drop(*rest_columns).join(more, "number", "left").select(
        "row", "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), base.alias("base_score"),
        (base + F.col("gain") + F.coalesce("more_gain", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every stored document with a model learned from about six sevenths of them.

    ``held_out`` marks the rest, chosen by a checksum of the id; rows without an id are learned from.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    documents = read_table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    model = fit(documents.where(~F.col("held_out")))
    return score(documents, model).select("row.*", "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"),
                                          "base_score", "score")
