"""Byte-level BPE encoding and decoding with ids equal to tiktoken's.

A text is split into words by the vocabulary's pattern. Most words are tokens
themselves, and a minimal perfect hash finds all of those of a text at once.
The others start as single bytes in a linked list, and a heap gives the pair of
neighbours to join next.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.sources.landed import read_table

#: The split pattern that belongs to the rank files.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: No word reaches from a visible character to the space after it, so long texts can be cut there.
BORDER = re.compile(r"\S(?= )")
#: Characters that are split into words at a time.
PART = 1_000_000
#: Words joined from bytes that a task remembers.
REMEMBERED = 400_000


class PerfectHash:
    """Numbers ``n`` different keys from 0 to ``n - 1`` without storing them.

    Each level gives every remaining key a slot and marks the slots that only
    one key took; keys that met another go on to the next level. A key's number
    is the count of marks before its own.
    """

    def __init__(self, keys: list[bytes]):
        left, marks, self.starts, start = self.hashes(keys), [], [], 0
        if len(np.unique(left)) < len(left):
            raise ValueError("keys are repeated")
        while len(left):
            self.starts.append((start, 2 * len(left)))
            slots = self.slots(left, len(marks), 2 * len(left))
            taken = np.bincount(slots, minlength=2 * len(left))
            marks.append(taken == 1)
            left = left[taken[slots] > 1]
            start += len(taken)
        self.marks = np.concatenate([*marks, np.zeros(0, bool)])
        self.before = np.cumsum(self.marks, dtype=np.int32) - self.marks

    @staticmethod
    def hashes(keys: Iterable[bytes]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64)

    @staticmethod
    def slots(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (hashes ^ (hashes >> np.uint64(level + 7))) * np.uint64(0x9E3779B97F4A7C15 + 2 * level)
        return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: Iterable[bytes]) -> np.ndarray:
        """The keys' numbers; a key that was not among the first ones gets -1 or any number."""
        hashes = self.hashes(keys)
        found, left = np.full(len(hashes), -1, np.int64), np.arange(len(hashes))
        for level, (start, size) in enumerate(self.starts):
            slots = start + self.slots(hashes[left], level, size)
            hit = self.marks[slots]
            found[left[hit]] = self.before[slots[hit]]
            left = left[~hit]
            if not len(left):
                break
        return found


class Codec:
    """A byte-level BPE vocabulary read from the bytes of a rank file."""

    def __init__(self, rank_file: bytes):
        lines = map(bytes.split, rank_file.splitlines())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.number = PerfectHash(list(self.ranks))
        #: Token and id under each number of the perfect hash.
        self.listed = [b""] * len(self.ranks)
        for token, at in zip(self.ranks, self.number(self.ranks)):
            self.listed[at] = token
        self.ids = [self.ranks[token] for token in self.listed]
        self.words = regex.compile(WORDS)
        self.joined = lru_cache(REMEMBERED)(self._joined)

    def _joined(self, word: bytes) -> list[int]:
        """Ids left after joining neighbours, lowest rank and then leftmost first, until no pair is a token."""
        ranks, size = self.ranks, len(word)
        ends = list(range(1, size + 1))  # end of the part that starts here, 0 once it was joined to the one before
        starts = list(range(-1, size))  # start of the part that ends here
        heap = [(rank, at, at + 1, at + 2) for at in range(size - 1) if (rank := ranks.get(word[at:at + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], starts[end] = end, 0, start
            if start and (rank := ranks.get(word[starts[start]:end])) is not None:
                heapq.heappush(heap, (rank, starts[start], start, end))
            if end < size and (rank := ranks.get(word[start:ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, end, ends[end]))
        return [ranks[word[at:end]] for at, end in enumerate(ends) if end]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; special tokens in them are plain text, and an empty text has no ids."""
        found = [[np.zeros(0, np.int32)] for _ in texts]
        owners, waiting, size = [], [], 0
        for owner, part in ((owner, part) for owner, text in enumerate(texts) for part in parts(text)):
            owners.append(owner)
            waiting.append(part)
            size += len(part)
            if size >= PART:
                self._encode(waiting, [found[at] for at in owners])
                owners, waiting, size = [], [], 0
        self._encode(waiting, [found[at] for at in owners])
        return [np.concatenate(ids) for ids in found]

    def _encode(self, texts: list[str], found: list[list[np.ndarray]]) -> None:
        """Add each text's ids to its list, looking up every different word once."""
        split = [self.words.findall(text) for text in texts]
        words = pa.array(chain.from_iterable(split), pa.string()).dictionary_encode()
        distinct = [word.encode() for word in words.dictionary.to_pylist()]
        ids = [[self.ids[at]] if at >= 0 and self.listed[at] == word else self.joined(word)
               for word, at in zip(distinct, self.number(distinct).tolist())]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.int32)
        codes = words.indices.to_numpy()
        # Ids of word k are flat[first[k]:first[k] + sizes[k]]: line these runs up in the order of the texts.
        first, runs = np.cumsum(sizes) - sizes, sizes[codes]
        ends = np.concatenate([[0], np.cumsum(runs)])
        lined_up = flat[np.repeat(first[codes] - ends[:-1], runs) + np.arange(ends[-1])]
        borders = ends[np.cumsum([0, *map(len, split)])]
        for ids_of_text, start, end in zip(found, borders, borders[1:]):
            ids_of_text.append(lined_up[start:end])

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that ``encode`` turned into ``ids``."""
        return b"".join(map(self.tokens.__getitem__, ids))


def parts(text: str) -> Iterator[str]:
    """The text in parts of about ``PART`` characters that can be split into words one by one."""
    at = 0
    while len(text) - at > PART and (border := BORDER.search(text, at + PART)):
        yield text[at:border.end()]
        at = border.end()
    yield text[at:]


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches' rows in slices of about ``PART`` bytes, so that only little of a batch is held twice."""
    for batch in batches:
        rows = max(1, batch.num_rows * PART // max(1, batch.nbytes))
        yield from (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))


@lru_cache(maxsize=1)
def codec_for(rank_file: bytes) -> Codec:
    """One codec, with the words that it remembers, for all tasks of a Python worker."""
    return Codec(rank_file)


def encode(documents: DataFrame, rank_file: bytes) -> DataFrame:
    """``doc_id`` and ``ids`` of every row of ``documents``.

    A null text has null ids, an empty one none; repeated rows stay and other
    columns are ignored.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(rank_file)
        for batch in slices(batches):
            texts = batch["text"].to_pylist()
            ids = [None if text is None else found for text, found in zip(texts, codec.encode([text or "" for text in texts]))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """The rows of ``encoded`` with ``data``, the UTF-8 bytes of the text, in place of ``ids``; null ids give null."""
    others = [name for name in encoded.columns if name != "ids"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(rank_file)
        for batch in slices(batches):
            data = [codec.decode(ids.values.to_numpy().tolist()) if ids.is_valid else None for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([*batch.select(others).columns, pa.array(data, pa.binary())], [*others, "data"])

    return encoded.mapInArrow(run, encoded.drop("ids").schema.add("data", "binary"))


def default_ranks() -> bytes:
    """The multilingual rank file in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every stored document; digests show whether ids or texts changed between two runs."""
    ranks = default_ranks()
    documents = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = encode(documents, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), "ids")
    return decode(encoded, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("data", 256).alias("decoded_sha256"))
