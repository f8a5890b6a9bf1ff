"""Phrases whose words stand together far more often than alone, by language.

A corpus has too many different n-grams to count them all as text, and most are rare. The first pass
counts their hashes in small hash partitions. Should one partition hold too many, it keeps a
Misra-Gries summary: counters that merge by addition, and from which, when there are too many, as
much is taken as removes the smallest. It may hold more counters than its n-grams divided by the
threshold, so every n-gram that is frequent enough keeps one. The second pass counts the n-grams
whose hashes are frequent exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.llm.texts import plain, text_of, word_lists

LONGEST = 3
# Bytes after which a piece of text ends, and the byte that marks it; UTF-8 never contains that one.
BREAKS, BREAK = b".,;:!?\n\x0b\x0c\r", b"\xff"
CHARACTERS = bytes(BREAK[0] if c in BREAKS else c + 32 if 65 <= c <= 90 else c for c in range(256))
SPACED_BREAK = b" " + BREAK + b" "
# Bytes of text whose n-grams are counted at a time; the numbers of its words fit into ID_BITS bits.
TEXT_AT_ONCE = 1_500_000
ID_BITS = 21
# N-grams that a task collects before it sends their counts on.
SUMMARY_SIZE = 1_000_000
# Counters in a row at most, since Spark hands rows to Python by the thousand.
ROW_COUNTERS = 256
# Text for each hash partition, and the counters that one may always hold.
PARTITION_BYTES = 4 * 1024 * 1024
PARTITION_COUNTERS = 3_000_000
# Bits that tell which n-grams are frequent. Their number is fixed, whatever the corpus; n-grams
# that share all their bits with others are counted too, and dropped afterwards.
FILTER_BITS = 1 << 27
# Odd factors that give a key its bits in the filter.
SLOT_FACTORS = (1, 0x9E3779B1, 0x85EBCA77)


class Grams:
    """Distinct n-grams of a stretch of words, with their counts and hashes."""

    def __init__(self, words: list[bytes], carried: int, lang: str):
        """Only n-grams that end after the first ``carried`` words are new."""
        found = pa.array(words, pa.binary()).dictionary_encode()
        self.words = found.dictionary
        ids = np.asarray(found.indices).astype(np.int64) + 1
        names = self.words.to_pylist()
        ids[ids == (names.index(BREAK) + 1 if BREAK in names else -1)] = 0
        keys, packed, whole = [], np.zeros(len(ids), np.int64), np.ones(len(ids), bool)
        for n in range(LONGEST):
            # The n-gram that ends at each word, as the numbers of its words.
            shifted = np.r_[np.zeros(n, np.int64), ids[: len(ids) - n]]
            whole &= shifted > 0
            packed = packed | shifted << ID_BITS * n
            keys.append(packed[carried:][whole[carried:]])
        self.n_words = len(keys[0])
        self.keys, self.counts = np.unique(np.concatenate(keys), return_counts=True)
        seed = xxhash.xxh3_64_intdigest(lang.encode())
        by_word = np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in [b"", *names]), np.uint64, len(names) + 1)
        self.hashes = np.zeros(len(self.keys), np.uint64)
        for ids in self._ids():
            mixed = (self.hashes ^ (self.hashes >> np.uint64(31))) * np.uint64(0x9FB21C651E98DF25)
            self.hashes = np.where(ids > 0, mixed + by_word[ids], self.hashes)
        self.hashes = (self.hashes ^ (self.hashes >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
        self.hashes ^= self.hashes >> np.uint64(32)

    def _ids(self) -> list[np.ndarray]:
        """Word numbers by place, from the first of the longest n-grams on; 0 where there is none."""
        return [self.keys >> ID_BITS * n & (1 << ID_BITS) - 1 for n in range(LONGEST - 1, -1, -1)]

    def phrases(self, chosen: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """The chosen n-grams as text, and their numbers of words."""
        ids = [i[chosen] for i in self._ids()]
        words = [self.words.take(pa.array(i - 1, mask=i == 0)) for i in ids]
        text = pc.binary_join_element_wise(*words, pa.scalar(b" "), null_handling="skip")
        return text.cast(pa.string()), sum((i > 0).astype(np.int32) for i in ids)


def word_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Grams]]:
    """N-grams of the texts of each language, from much text at a time.

    Text waits as bytes, which take far less memory than its words.
    """
    waiting: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}

    def grams(lang: str) -> Iterator[tuple[str, Grams]]:
        tail: list[bytes] = []
        for words in word_lists(b"".join(waiting.pop(lang)), TEXT_AT_ONCE):
            yield lang, Grams(tail + words, len(tail), lang)
            tail = (tail + words)[1 - LONGEST :]
        del sizes[lang]

    for batch in batches:
        for lang, text in zip(batch[0].to_pylist(), batch[1].cast(pa.binary()).to_pylist()):
            marked = text.translate(CHARACTERS).replace(BREAK, SPACED_BREAK) + SPACED_BREAK
            waiting.setdefault(lang, []).append(marked)
            sizes[lang] = sizes.get(lang, 0) + len(marked)
            if sizes[lang] >= TEXT_AT_ONCE:
                yield from grams(lang)
            if len(sizes) > 50:
                # Many languages: count the one that came first, so that little text waits.
                yield from grams(next(iter(sizes)))
    for lang in list(waiting):
        yield from grams(lang)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[starts], np.add.reduceat(counts[order], starts)


def merged(keys: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """One Misra-Gries summary out of the counters of several.

    With summaries of ``mass`` n-grams in all, no count is too low by more than
    ``mass / (capacity + 1)``, however they are merged.
    """
    keys, counts = summed(keys, counts)
    if len(keys) > capacity:
        counts = counts - np.partition(counts, len(keys) - capacity - 1)[len(keys) - capacity - 1]
        keys, counts = keys[counts > 0], counts[counts > 0]
    return keys, counts


def partition_of(hashes: np.ndarray, partitions: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(partitions) >> np.uint64(32)).astype(np.int64)


def slots_of(keys: np.ndarray, slots: int) -> Iterator[np.ndarray]:
    """The bits of a partition's filter that stand for keys of 32 bits, one bit of each key at a time."""
    for factor in SLOT_FACTORS:
        mixed = keys.astype(np.uint64) * np.uint64(factor) & np.uint64(0xFFFFFFFF)
        yield (mixed * np.uint64(slots) >> np.uint64(32)).astype(np.int64)


def summaries(partitions: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """N-gram counters of a task's texts: rows of 32-bit keys and counts for each hash partition.

    Rows without keys tell how many n-grams the others hold.
    """

    def emit(hashes: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
        keys, sums = summed(np.concatenate(hashes), np.concatenate(counts))
        parts = partition_of(keys, partitions)
        new = np.arange(len(keys)) % ROW_COUNTERS == 0
        new[1:] |= parts[1:] != parts[:-1]
        starts = np.flatnonzero(new)
        offsets = pa.py_buffer((np.r_[starts, len(keys)] * 4).astype(np.int32))
        packed = [
            pa.Array.from_buffers(pa.binary(), len(starts), [None, offsets, pa.py_buffer(values.astype(np.uint32))])
            for values in (keys & np.uint64(0xFFFFFFFF), np.minimum(sums, 0xFFFFFFFF))
        ]
        first = np.flatnonzero(np.r_[True, parts[1:] != parts[:-1]])
        masses, none = np.add.reduceat(sums, first), pa.nulls(len(first), pa.binary())
        columns = [np.r_[parts[first], parts[starts]], np.r_[masses, np.zeros(len(starts), np.int64)]]
        return pa.RecordBatch.from_arrays(
            [*map(pa.array, columns), *(pa.concat_arrays([none, p]) for p in packed)], names=["part", "mass", "keys", "counts"]
        )

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts, size = [], [], 0
        for _, grams in word_stretches(batches):
            if len(grams.keys):
                hashes.append(grams.hashes)
                counts.append(grams.counts)
                size += len(grams.keys)
            if size >= SUMMARY_SIZE:
                yield emit(hashes, counts)
                hashes, counts, size = [], [], 0
        if size:
            yield emit(hashes, counts)

    return summarize


def survivors(threshold: int, slots: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add up the counters of each partition; returns the bits of the keys that may be frequent.

    Rows come by partition, those without keys first.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, mass, waiting = None, 0, 0
        keys, counts = [], []

        def fold() -> None:
            state = merged(np.concatenate(keys), np.concatenate(counts), max(mass // threshold + 1, PARTITION_COUNTERS))
            keys[:], counts[:] = [state[0]], [state[1]]

        def bits() -> pa.RecordBatch:
            fold()
            # Counts are exact unless counters had to go.
            frequent = keys[0][counts[0] >= threshold] if counts[0].sum() == mass else keys[0]
            flags = np.zeros(slots, bool)
            for slot in slots_of(frequent, slots):
                flags[slot] = True
            return pa.RecordBatch.from_arrays([pa.array([now]), pa.array([np.packbits(flags).tobytes()])], names=["part", "bits"])

        for batch in batches:
            for part, some_mass, some_keys, some_counts in zip(*(c.to_pylist() for c in batch.columns)):
                if part != now:
                    if now is not None:
                        yield bits()
                    now, mass, waiting = part, 0, 0
                    keys, counts = [], []
                if some_keys is None:
                    mass += some_mass
                    continue
                keys.append(np.frombuffer(some_keys, np.uint32))
                counts.append(np.frombuffer(some_counts, np.uint32).astype(np.int64))
                waiting += len(keys[-1])
                if waiting > max(len(keys[0]), SUMMARY_SIZE):
                    fold()
                    waiting = 0
        if now is not None:
            yield bits()

    return merge


def frequent_phrases(documents: DataFrame, threshold: int) -> DataFrame:
    """``(lang, phrase, words, count)`` of all n-grams of up to three words found ``threshold``
    times or more in a language; the empty phrase counts all words."""
    spark = documents.sparkSession
    texts = plain(documents, "lang", "text").select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), text_of().alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = max(size // PARTITION_BYTES + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    slots = max(FILTER_BITS // partitions // 8, 1) * 8

    counters = texts.mapInArrow(summaries(partitions), "part long, mass long, keys binary, counts binary")
    placed = counters.repartition("part").sortWithinPartitions("part", F.col("keys").isNotNull())
    known = np.zeros((partitions, slots // 8), np.uint8)
    for row in placed.mapInArrow(survivors(threshold, slots), "part long, bits binary").collect():
        known[row.part] = np.frombuffer(row.bits, np.uint8)
    kept = spark.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, grams in word_stretches(batches):
            chosen = np.ones(len(grams.keys), bool)
            parts = partition_of(grams.hashes, partitions)
            for slot in slots_of(grams.hashes & np.uint64(0xFFFFFFFF), slots):
                chosen &= (kept.value[parts, slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1).astype(bool)
            chosen = np.flatnonzero(chosen)
            text, words = grams.phrases(chosen)
            columns = [
                pa.concat_arrays([text, pa.array([""])]), pa.array(np.r_[words, 0].astype(np.int32)),
                pa.array(np.r_[grams.counts[chosen], grams.n_words]),
            ]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(columns[0])), *columns], names=["lang", "phrase", "words", "count"])

    found = texts.mapInArrow(count, "lang string, phrase string, words int, count long")
    counts = found.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count"))
    return counts.where((F.col("count") >= threshold) | (F.col("words") == 0))


def collocations(documents: DataFrame, threshold: int = 10, inside_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words in each language, by how closely they belong together.

    Texts are cut into pieces at punctuation and line ends, and phrases never cross pieces. Of
    all ways to cut a phrase in two, the one with the lowest score counts:
    ``floor(1000000 * a * a / (l * r))`` for ``a`` places of the phrase and ``l`` and ``r`` of its
    two parts. Phrases that occur less than ``threshold`` times are left out, as are those that a
    longer one contains in ``inside_percent`` of their places or more.

    Returns ``lang, rank, phrase, a, l, r, n, score``, where ``n`` counts all words. Ties go to the
    more frequent phrase, then by text. A null language is ``und``, a null text is empty, repeated
    rows count again, and other columns are ignored.
    """
    counts = stored(frequent_phrases(documents, threshold), "phrases")
    candidates = counts.where("words > 1").select("lang", "phrase", F.col("count").alias("a"), F.split("phrase", " ").alias("w"))
    part = lambda first, size: F.array_join(F.slice("w", first, size), " ")
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.size("w")).alias("rest")
    )
    # Never broadcast: the table of phrases grows with the corpus, and its files are much smaller than its rows.
    of = lambda column, name: counts.select("lang", F.col("phrase").alias(column), F.col("count").alias(name)).hint("merge")
    cuts = cuts.join(of("first", "l"), ["lang", "first"]).join(of("rest", "r"), ["lang", "rest"])
    # Decimals, since products of counts may pass 64 bits.
    exact = "cast({} as decimal(15, 0))".format
    score = F.expr(f"(1000000 * {exact('a')} * {exact('a')}) div ({exact('l')} * {exact('r')})")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    longer = candidates.where(F.size("w") > 2).select("lang", "a", F.explode(F.array(part(F.lit(1), F.lit(2)), part(F.lit(2), F.lit(2)))).alias("phrase"))
    inside = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = scored.join(inside, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < inside_percent * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    words = counts.where("words = 0").select("lang", F.col("count").alias("n"))
    return best.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
