"""Removal of passages that a document shares with an earlier one.

Seeds are runs of ``SEED_WORDS`` words with the smallest hash among their neighbours (winnowing),
so equal windows of ``length`` words hold the same seed. Documents are joined on their seeds, and
each match is extended to both sides: first as far as windows with this seed reach, which settles
whole copies at once, and where documents part within that reach, window by window. Of all
documents that share an extension, only the one with the smallest ``doc_id`` is kept track of, so
thousands of copies cost no pairs. Overlapping windows grow into maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.llm.suffix_dedup import over_windows, runs, same_document
from tidemark.llm.texts import MEMO_SIZE, text_of, word_lists

# Words of a seed.
SEED_WORDS = 16
# Windows of a text that are handled together.
CHUNK_WINDOWS = 1_000_000


class WordHashes(dict):
    """Remembers a 64-bit hash of every word that it is asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, text: bytes) -> np.ndarray:
        """The hashes of all words of a text, in order."""
        parts = [np.empty(0, np.uint64)]
        for words in word_lists(text):
            if len(self) > MEMO_SIZE:
                self.clear()
            parts.append(np.fromiter(map(self.__getitem__, words), np.uint64, len(words)))
        return np.concatenate(parts)


def seed_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of the ``SEED_WORDS`` words from each word on."""
    width = 1
    while width < SEED_WORDS:
        words = (words[:-width] ^ (words[:-width] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + words[width:]
        width *= 2
    return (words ^ (words >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)


def reaches(words: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Start, number of windows, seed and digest of all stretches whose windows share a seed."""
    for offset in range(0, len(words) - length + 1, CHUNK_WINDOWS):
        part = words[offset : offset + CHUNK_WINDOWS + length - 1]
        seeds = over_windows(np.minimum, seed_hashes(part), length - SEED_WORDS + 1)
        starts = np.flatnonzero(np.r_[True, seeds[1:] != seeds[:-1]])
        sizes = np.diff(np.r_[starts, len(seeds)])
        yield starts + offset, sizes, seeds[starts], digests(part, starts, sizes + length - 1)


def digests(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each given stretch of words."""
    view, digest = memoryview(np.ascontiguousarray(words)).cast("B"), xxhash.xxh3_64_intdigest
    ends = (8 * (starts + sizes)).tolist()
    return np.fromiter((digest(view[a:b]) for a, b in zip((8 * starts).tolist(), ends)), np.uint64, len(starts))


def one_batch(parts: list[tuple], names: list[str], **given: pa.Array) -> Iterator[pa.RecordBatch]:
    """All parts as one batch; the first item of each says to which row of the given columns it belongs."""
    if parts:
        rows = pa.array(np.repeat([p[0] for p in parts], [len(p[1]) for p in parts]))
        columns = [pa.array(np.concatenate(column)) for column in list(zip(*parts))[1:]]
        yield pa.RecordBatch.from_arrays([*(c.take(rows) for c in given.values()), *columns], names=[*given, *names])


def find_copies(documents: DataFrame, length: int) -> DataFrame:
    """``(doc_id, mark, spans)``: word spans of each document that an earlier one holds too.

    ``documents`` has the columns ``doc_id``, ``mark`` (a hash of the text) and ``text``.
    """

    def seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            parts = [
                (own, start, windows, anchor.view(np.int64), digest.view(np.int64))
                for own, text in enumerate(batch[2].cast(pa.binary()).to_pylist())
                for start, windows, anchor, digest in reaches(hashes.of(text), length)
            ]
            yield from one_batch(parts, ["start", "windows", "seed", "digest"], doc_id=batch[0], mark=batch[1])

    found = documents.where("doc_id is not null").mapInArrow(
        seed, "doc_id long, mark long, start long, windows long, seed long, digest long"
    )
    ids = found.groupBy("seed").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    # Tables are written before a join, since Spark splits large partitions of plain shuffles only.
    shared = stored(ids.where("low < high").select("seed"), "shared-seeds")
    found = stored(found.join(shared, "seed"), "seeded")

    # Documents that agree as far as windows with the seed reach: all but the first are copies.
    alike = stored(
        found.groupBy("seed", "digest").agg(F.min(F.struct("doc_id", "mark", "start", "windows")).alias("at"), F.max("doc_id").alias("high")),
        "alike",
    )
    copies = found.join(alike.where("at.doc_id < high").select("seed", "digest", F.col("at.doc_id").alias("first")), ["seed", "digest"])
    whole = copies.where("first < doc_id").select(
        "doc_id", "mark", F.col("start").alias("begin"), (F.col("start") + F.col("windows") + length - 1).alias("end")
    )
    partly = stored(partial_copies(documents, alike, length), "partial-copies")
    # Copies of these are removed as a whole above; here are the documents that came first.
    parts = found.join(partly, ["seed", "digest"]).where("doc_id = first").select(
        "doc_id", "mark", (F.col("start") + F.col("low")).alias("begin"), (F.col("start") + F.col("high") + length).alias("end")
    )
    return whole.union(parts).groupBy("doc_id", "mark").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))


def partial_copies(documents: DataFrame, alike: DataFrame, length: int) -> DataFrame:
    """Window ranges ``(seed, digest, first, low, high)`` that an earlier document holds, for
    stretches that share their seed with different ones."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            parts = []
            for own, (text, wanted) in enumerate(zip(batch[1].cast(pa.binary()).to_pylist(), batch[2].to_pylist())):
                words = hashes.of(text)
                for w in wanted:
                    place = np.arange(w["windows"])
                    window = digests(words, place + w["start"], np.full(len(place), length)).view(np.int64)
                    parts.append((own, np.full(len(place), w["seed"]), np.full(len(place), w["digest"]), place, window))
            yield from one_batch(parts, ["seed", "digest", "place", "window"], doc_id=batch[0])

    different = alike.groupBy("seed").agg(F.min("at.doc_id").alias("low"), F.max("at.doc_id").alias("high")).where("low < high")
    wanted = alike.join(stored(different.select("seed"), "different"), "seed").groupBy("at.doc_id", "at.mark").agg(
        F.collect_list(F.struct("seed", "digest", "at.start", "at.windows")).alias("wanted")
    )
    texts = same_document(documents, wanted, "inner").select("doc_id", "text", "wanted")
    windows = stored(texts.mapInArrow(extend, "doc_id long, seed long, digest long, place long, window long"), "windows")
    first = windows.groupBy("seed", "window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    copied = windows.join(stored(first.drop("high"), "first-windows"), ["seed", "window"]).where("low < doc_id")
    # Neighbouring places differ from their row numbers by the same amount.
    in_order = F.row_number().over(Window.partitionBy("seed", "digest").orderBy("place"))
    return copied.withColumn("run", F.col("place") - in_order).groupBy("seed", "digest", F.col("doc_id").alias("first"), "run").agg(
        F.min("place").alias("low"), F.max("place").alias("high")
    ).drop("run")


def remaining(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """The words outside the spans, joined by one space, and how many words there are and go."""
    rows = []
    for text, own in zip(texts, spans):
        words = [w for part in word_lists(text.encode(errors="replace")) for w in part]
        if own is None:
            rows.append((b" ".join(words).decode(), len(words), 0, 0))
            continue
        edges = np.zeros(len(words) + 1, np.int64)
        for side, change in (("begin", 1), ("end", -1)):
            np.add.at(edges, [s[side] for s in own], change)
        gone = np.cumsum(edges[:-1]) > 0
        kept = [w for w, g in zip(words, gone.tolist()) if not g]
        rows.append((b" ".join(kept).decode(), len(words), int(gone.sum()), len(runs(gone)[0])))
    return pd.DataFrame(rows, columns=["text", "words", "removed", "passages"])


def without_copied_passages(documents: DataFrame, length: int = 50, into: str = "kept") -> DataFrame:
    """``documents`` with a struct of what earlier documents leave of the text.

    A word goes if it lies in ``length`` consecutive words that also stand in a document with a
    smaller ``doc_id``. All windows are judged on the input. The struct holds the remaining words as
    ``text``, joined by one space, and the numbers of ``words``, of words ``removed`` and of maximal
    ``passages`` removed. It replaces a column of its name; other columns stay as they are.

    A null text has no words. Rows that share a ``doc_id`` do not count as earlier than each other,
    so repeated rows keep their text. Rows without a ``doc_id`` keep theirs and remove nothing.
    """
    if length < SEED_WORDS:
        raise ValueError(f"passages must have at least {SEED_WORDS} words")
    others = [c for c in documents.columns if c != into]
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text_of()).alias("mark"), text_of().alias("text"),
        F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"),
    )
    spans = find_copies(texts.drop("row"), length)
    cut_out = F.pandas_udf(remaining, "text string, words long, removed long, passages long")
    return same_document(texts, spans, "left").select(F.col("row"), cut_out("text", "spans").alias(into)).select("row.*", into)
