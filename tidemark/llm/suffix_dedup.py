"""Removal of long strings that occur more than once in a corpus.

Equal strings of ``length`` bytes hold the same smallest hash of a short byte run. Each text is
cut where that smallest hash changes, and only segments whose hash occurs again, inside or
elsewhere, can hold a repeated string. Segments with equal bytes are folded into one. The others that share a hash
are indexed together: their suffixes, ordered by ``length`` bytes, give a Burrows-Wheeler
transform. Intervals of suffixes with a common prefix are extended backwards, breadth first,
so that places where neighbouring suffixes part are found by increasing common length. The
search stops at ``length``: suffixes that have not parted by then start a repeated string.
A hash that stands in more distinct text than one index holds is split further: its strings of
``length`` bytes are spread over the cluster by their own hashes and counted.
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
from tidemark.llm.texts import plain, text_of

# Bytes of the runs whose hashes place the cuts.
RUN_BYTES = 32
# Bytes of text cut at a time, and window starts of a long text that are handled together.
CHUNK_BYTES = 1_000_000
# Bytes of segments indexed together; positions then mostly fit into 20 bits.
INDEX_BYTES = 900_000
POSITION_BITS = 20
# No UTF-8 text contains this byte; it stands between indexed segments.
SEPARATOR = 0xFF
SEEDED = 5


def run_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each run of ``RUN_BYTES`` bytes."""
    hashes, width = data.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15), 1
    while width < RUN_BYTES:
        hashes = hashes[:-width] * np.uint64(0xD6E8FEB86659FD93 + 2 * width) + hashes[width:]
        hashes ^= hashes >> np.uint64(32)
        width *= 2
    return hashes * np.uint64(0xFF51AFD7ED558CCD)


def over_windows(choose: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """The smallest or largest value in each window of ``size`` neighbours."""
    width = 1
    while 2 * width <= size:
        values, width = choose(values[:-width], values[width:]), 2 * width
    rest = size - width
    return choose(values[: len(values) - rest], values[rest:]) if rest else values


def segments(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Text number, start, number of windows, smallest hash, digest, and whether the hash occurs
    more than once inside, for every segment."""
    part: list[tuple[int, int, bytes]] = []
    size = 0
    for k, text in enumerate(texts):
        for start in range(0, max(len(text) - length + 1, 0), CHUNK_BYTES):
            part.append((k, start, text[start : start + CHUNK_BYTES + length - 1]))
            size += len(part[-1][2])
            if size >= CHUNK_BYTES:
                yield cut(part, length)
                part, size = [], 0
    if part:
        yield cut(part, length)


def cut(part: list[tuple[int, int, bytes]], length: int) -> tuple[np.ndarray, ...]:
    joined = b"".join(text for *_, text in part)
    sizes = np.array([len(text) for *_, text in part])
    ends = np.cumsum(sizes)
    hashes, width = run_hashes(np.frombuffer(joined, np.uint8)), length - RUN_BYTES + 1
    low = over_windows(np.minimum, hashes, width)
    new = np.r_[True, low[1:] != low[:-1]]
    new[(ends - sizes)] = True
    starts = np.flatnonzero(new)
    own = np.searchsorted(ends, starts, side="right")
    stops = np.minimum(np.r_[starts[1:], len(low)], ends[own] - length + 1)
    starts, own, stops = (x[stops > starts] for x in (starts, own, stops))
    # Places of smallest hashes: no window that holds them has a smaller one than theirs.
    edge = np.zeros(width - 1, np.uint64)
    places = np.flatnonzero(over_windows(np.maximum, np.r_[edge, low, edge], width) == hashes)
    twice = np.flatnonzero(hashes[places[1:]] == hashes[places[:-1]])
    first, second = places[twice], places[twice + 1]
    again = np.searchsorted(second, stops + width - 1) > np.searchsorted(first, starts)
    view, digest = memoryview(joined), xxhash.xxh3_64_intdigest
    digests = np.fromiter((digest(view[a : b + length - 1]) for a, b in zip(starts.tolist(), stops.tolist())), np.uint64, len(starts))
    number, offset = (np.array([p[i] for p in part]) for i in (0, 1))
    return number[own], starts - (ends - sizes)[own] + offset[own], stops - starts, low[starts], digests, again


def suffix_order(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions sorted by the bytes that follow, up to ``depth`` at least, and the order's
    places where the first ``SEEDED`` bytes change."""
    n = len(data)
    padded = np.r_[data, np.full(SEEDED, SEPARATOR, np.uint8)].astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(SEEDED):
        key = key << np.uint64(8) | padded[i : n + i]
    order, new = sorted_positions(key, None)
    first, width = new, SEEDED
    while width < depth and not new.all():
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(new) - 1
        beyond = np.r_[rank[width:], np.full(min(width, n), n - 1, np.uint64)][:n]
        order, new = sorted_positions(rank, beyond)
        width *= 2
    return order, first


def sorted_positions(key: np.ndarray, second: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of their keys, and where a new key begins."""
    n, bits = len(key), np.uint64(POSITION_BITS)
    if n < 1 << POSITION_BITS:
        # One plain sort of key and position in a single number is much faster than argsort.
        whole = key if second is None else key << bits | second
        packed = np.sort(whole << bits | np.arange(n, dtype=np.uint64))
        keys = packed >> bits
        return (packed & np.uint64((1 << POSITION_BITS) - 1)).astype(np.int64), np.r_[True, keys[1:] != keys[:-1]]
    order = np.argsort(key, kind="stable") if second is None else np.lexsort((second, key))
    new = key[order][1:] != key[order][:-1]
    if second is not None:
        new |= second[order][1:] != second[order][:-1]
    return order, np.r_[True, new]


def repeated_starts(data: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each position occur elsewhere in the data.

    The data must end with a separator. Positions with a separator in their bytes have no
    defined value.
    """
    n = len(data)
    order, parted = suffix_order(data, length)
    before = data[order - 1]  # the transform: the byte in front of each suffix
    by_byte = np.argsort(before, kind="stable")
    step = np.empty(n, np.int64)  # where the suffix that starts one byte earlier stands
    step[by_byte] = np.arange(n)
    same = before[by_byte][1:] == before[by_byte][:-1]
    following, previous = np.full(n, n), np.full(n, -1)
    following[by_byte[:-1][same]] = by_byte[1:][same]
    previous[by_byte[1:][same]] = by_byte[:-1][same]

    parted = np.r_[parted, True]
    left = np.flatnonzero(parted[:-1])
    right = np.r_[left[1:], n]
    for _ in range(SEEDED, length):
        size = right - left
        place = np.repeat(left - (np.cumsum(size) - size), size) + np.arange(size.sum())
        place, begin, end = (x[before[place] != SEPARATOR] for x in (place, np.repeat(left, size), np.repeat(right, size)))
        left = np.sort(step[place[previous[place] < begin]])
        right = np.sort(step[place[following[place] >= end]]) + 1
        new = ~parted[right]
        left, right = left[new], right[new]
        if not len(left):
            break
        parted[right] = True
    repeated = np.empty(n, bool)
    repeated[order] = ~(parted[:-1] & parted[1:])
    return repeated


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last position of every run of true values."""
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False]))
    return edges[::2], edges[1::2] - 1


def find_repeats(documents: DataFrame, length: int) -> DataFrame:
    """``(doc_id, mark, spans)``: byte spans of each document that a repeated string covers."""

    def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, mark = batch.column(0), batch.column(1)
            for own, start, windows, anchor, digest, again in segments(batch.column(2).cast(pa.binary()).to_pylist(), length):
                rows = pa.array(own)
                yield pa.RecordBatch.from_arrays(
                    [doc.take(rows), mark.take(rows), *map(pa.array, (start, windows, anchor.view(np.int64), digest.view(np.int64), again))],
                    names=["doc_id", "mark", "start", "windows", "anchor", "digest", "again"],
                )

    found = documents.mapInArrow(
        cut_texts, "doc_id long, mark long, start long, windows long, anchor long, digest long, again boolean"
    )
    shared = found.groupBy("anchor").agg(
        F.count("*").alias("n"), F.min("digest").alias("a"), F.max("digest").alias("b"), F.max("again").alias("inside")
    )
    # Written first: Spark splits the join's largest partitions only if both sides are plain shuffles.
    shared = stored(shared.where("n > 1 or inside").select("anchor", F.expr("a != b or inside").alias("mixed")), "shared")
    found = stored(found.drop("again").join(shared, "anchor"), "segments")

    whole = found.where("not mixed").select("doc_id", "mark", F.col("start").alias("begin"), (F.col("start") + F.col("windows") + length - 1).alias("end"))
    partly = found.where("mixed")
    ranges = stored(indexed_repeats(documents, partly, length), "repeats")
    parts = partly.join(ranges, ["anchor", "digest"]).select(
        "doc_id", "mark", (F.col("start") + F.col("low")).alias("begin"), (F.col("start") + F.col("high") + length).alias("end")
    )
    return whole.union(parts).groupBy("doc_id", "mark").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))


def indexed_repeats(documents: DataFrame, mixed: DataFrame, length: int) -> DataFrame:
    """Window ranges ``(anchor, digest, low, high)`` that are repeated, per distinct segment.

    Anchors with more than ``INDEX_BYTES`` of distinct segments are counted, not indexed.
    """
    distinct = mixed.groupBy("anchor", "digest").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "mark", "start", "windows")).alias("at")
    )
    sizes = distinct.groupBy("anchor").agg((F.sum(F.col("at.windows") + length) > INDEX_BYTES).alias("crowded"))
    wanted = distinct.join(sizes, "anchor").groupBy("at.doc_id", "at.mark").agg(
        F.collect_list(F.struct("anchor", "digest", "copies", "crowded", "at.start", "at.windows")).alias("wanted")
    )
    body = F.col("text").cast("binary")
    pieces = F.transform(
        "wanted",
        lambda s: F.struct(
            s["anchor"].alias("anchor"), s["digest"].alias("digest"), s["copies"].alias("copies"), s["crowded"].alias("crowded"),
            F.substring(F.col("body"), (s["start"] + 1).cast("int"), (s["windows"] + length - 1).cast("int")).alias("bytes"),
        ),
    )
    texts = same_document(documents, wanted, "inner").withColumn("body", body).select(F.explode(pieces).alias("s")).select("s.*")
    texts = stored(texts, "mixed-segments")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchor, digest, copies, pieces in whole_anchors(batches):
            sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1
            starts = np.cumsum(sizes) - sizes
            mark = bytes([SEPARATOR])
            flags = repeated_starts(np.frombuffer(mark.join(pieces) + mark, np.uint8), length)
            out = []
            for k, (at, size) in enumerate(zip(starts.tolist(), (sizes - length).tolist())):
                low, high = runs(flags[at : at + size]) if copies[k] == 1 else ([0], [size - 1])
                out.extend((k, a, b) for a, b in zip(low, high))
            if out:
                own, low, high = np.array(out, np.int64).T
                yield pa.RecordBatch.from_arrays(list(map(pa.array, (anchor[own], digest[own], low, high))), names=["anchor", "digest", "low", "high"])

    placed = texts.where("not crowded").drop("crowded").repartition("anchor").sortWithinPartitions("anchor")
    indexed = placed.mapInArrow(index, "anchor long, digest long, low long, high long")
    return indexed.union(counted_repeats(texts.where("crowded").drop("crowded"), length))


def counted_repeats(texts: DataFrame, length: int) -> DataFrame:
    """Like ``indexed_repeats``, by counting the hash of every window of the given segments.

    Counts are combined before the shuffle, and the join can be split, so neither a common
    anchor nor a common window is work for a single task.
    """

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, digest, copies, piece in zip(*(column.to_pylist() for column in batch.columns)):
                view, n = memoryview(piece), len(piece) - length + 1
                hashes = np.fromiter((xxhash.xxh3_64_intdigest(view[i : i + length]) for i in range(n)), np.uint64, n)
                columns = [np.full(n, anchor), np.full(n, digest), np.full(n, copies), np.arange(n), hashes.view(np.int64)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["anchor", "digest", "copies", "place", "window"])

    windows = texts.mapInArrow(hash_windows, "anchor long, digest long, copies long, place long, window long")
    repeated = windows.groupBy("anchor", "window").agg(F.sum("copies").alias("n")).where("n > 1")
    found = windows.join(stored(repeated.select("anchor", "window"), "repeated"), ["anchor", "window"], "left_semi")
    # Neighbouring places differ from their row numbers by the same amount.
    in_order = F.row_number().over(Window.partitionBy("anchor", "digest").orderBy("place"))
    return found.withColumn("run", F.col("place") - in_order).groupBy("anchor", "digest", "run").agg(
        F.min("place").alias("low"), F.max("place").alias("high")
    ).drop("run")


def whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]]:
    """Consecutive rows of about ``INDEX_BYTES``, cut only between anchors."""
    anchors, digests, copies, pieces, size = [], [], [], [], 0
    for batch in batches:
        for a, d, c, p in zip(*(column.to_pylist() for column in batch.columns)):
            if anchors and size + len(p) >= INDEX_BYTES and a != anchors[-1]:
                yield np.array(anchors), np.array(digests), np.array(copies), pieces
                anchors, digests, copies, pieces, size = [], [], [], [], 0
            anchors.append(a)
            digests.append(d)
            copies.append(c)
            pieces.append(p)
            size += len(p) + 1
    if pieces:
        yield np.array(anchors), np.array(digests), np.array(copies), pieces


def same_document(documents: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Join by doc_id and text mark; rows without a doc_id match by their text alone."""
    other = other.withColumnsRenamed({"doc_id": "other_id", "mark": "other_mark"})
    match = F.col("doc_id").eqNullSafe(F.col("other_id")) & (F.col("mark") == F.col("other_mark"))
    return documents.join(other, match, how).drop("other_id", "other_mark")


def remaining(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """Text bytes outside the spans, and the number of maximal removed runs."""
    kept, runs_removed = [], []
    for text, own in zip(texts, spans):
        if own is None:
            kept.append(None)
            runs_removed.append(0)
            continue
        parts, at, count = [], 0, 0
        for begin, end in sorted((s["begin"], s["end"]) for s in own):
            if begin > at or not count:
                parts.append(text[at:begin])
                count += 1
            at = max(at, end)
        kept.append(b"".join([*parts, text[at:]]))
        runs_removed.append(count)
    return pd.DataFrame({"bytes": kept, "spans": runs_removed})


def without_repeats(documents: DataFrame, length: int = 200) -> DataFrame:
    """``documents`` with ``kept``: the bytes of the text that no repeated string covers, and
    the number of maximal runs removed.

    A string of ``length`` bytes is repeated if it starts at any other place of any text, its
    own included; places may overlap, and strings never cross texts. All strings are judged on
    the input. A null text is empty. The result has all columns of the input, whose names must
    not include ``mark``, ``spans`` or ``kept``.
    """
    texts = documents.withColumn("mark", F.xxhash64(text_of()))
    narrow = texts.select("doc_id", "mark", text_of().alias("text"))
    spans = find_repeats(narrow, length)
    cut_out = F.pandas_udf(remaining, "bytes binary, spans long")
    joined = same_document(texts, spans, "left")
    body = text_of().cast("binary")
    done = joined.withColumn("kept", cut_out(F.when(F.col("spans").isNotNull(), body), F.col("spans")))
    return done.withColumn("kept", F.struct(F.coalesce("kept.bytes", body).alias("bytes"), F.col("kept.spans").alias("spans"))).drop("mark", "spans")
