"""Near-duplicate groups by SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints that differ in at most ``max_bits`` bits agree on all but that many of their
bit blocks. The index has these shared masked patterns as its top nodes, one for each choice
of agreeing blocks; Spark's shuffle brings the fingerprints of a node together. Below,
fingerprints stand in Gray order, where neighbours share many bits. Groups of neighbours form
upper nodes that hold the bits all of them share. A search adds up the differences from the
top down and drops a whole group once they exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.storage import stored
from tidemark.llm.texts import plain

SEED = 42
FAN_OUT = 8
# Shingle hashes turned into bits at a time, and index nodes compared at a time.
HASHES_AT_ONCE = 100_000
NODES_AT_ONCE = 2_000_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The bits set in over half of the shingles' 64-bit hashes; zero for a text without words."""
    words = (text or "").encode(errors="replace").lower().split()
    if not words:
        return 0
    joined = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        octets = hashes[at : at + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.int64)[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of_batch(text)


def block_masks(max_bits: int) -> list[int]:
    """Masks of the block choices of which one holds no difference, for any two close fingerprints."""
    count = max_bits + 4
    edges = [64 * i // count for i in range(count + 1)]
    blocks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, count - max_bits)]


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the order in which neighbours differ by one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """A forest over fingerprints sorted by group and Gray rank."""

    def __init__(self, group: np.ndarray, codes: np.ndarray):
        """Levels from the leaves up: values, mask of bits not shared higher up, first child."""
        self.codes, self.levels = codes, []
        values, shared = codes, np.full(len(codes), ~np.uint64(0))
        first = np.arange(len(codes) + 1)
        while True:
            starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            if len(starts) == len(group):
                break
            place = np.arange(len(group)) - np.repeat(starts, np.diff(np.r_[starts, len(group)]))
            heads = np.flatnonzero(place % FAN_OUT == 0)
            every, some = np.bitwise_and.reduceat(values, heads), np.bitwise_or.reduceat(values, heads)
            above = np.bitwise_and.reduceat(shared, heads) & ~(every ^ some)
            parent = np.repeat(np.arange(len(heads)), np.diff(np.r_[heads, len(group)]))
            self.levels.append((values, shared & ~above[parent], first))
            values, shared, group, first = every, above, group[heads], np.r_[heads, len(group)]
        self.levels.append((values, shared, first))
        self.roots = np.searchsorted(starts, np.arange(len(starts)))

    def pairs(self, query: np.ndarray, root: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Leaves within ``max_bits`` of each query leaf, searched from the root of its group."""
        node, distance = root, np.zeros(len(query), np.int64)
        for height in range(len(self.levels) - 1, -1, -1):
            values, mask, first = self.levels[height]
            distance = distance + np.bitwise_count((self.codes[query] ^ values[node]) & mask[node])
            near = distance <= max_bits
            query, node, distance = query[near], node[near], distance[near]
            if height:
                size = first[node + 1] - first[node]
                offset = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                node = np.repeat(first[node], size) + offset
                query, distance = np.repeat(query, size), np.repeat(distance, size)
        return query, node


def joined_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Give linked positions the smallest label among them."""
    while True:
        a, b = labels[left], labels[right]
        open_ = a != b
        if not open_.any():
            return labels
        left, right, low = left[open_], right[open_], np.minimum(a, b)[open_]
        np.minimum.at(labels, a[open_], low)
        np.minimum.at(labels, b[open_], low)
        while (labels[labels] != labels).any():
            labels = labels[labels]


def links_in_groups(group: np.ndarray, codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """One link from every fingerprint to the first one of its part of the group."""
    order = np.lexsort((gray_rank(codes), group))
    group, codes = group[order], codes[order]
    index = GrayIndex(group, codes)
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[starts, len(group)])
    root, size = np.repeat(np.arange(len(starts)), sizes), np.repeat(sizes, sizes)
    labels, work = np.arange(len(codes)), np.cumsum(size)
    at = 0
    while at < len(codes):
        to = max(at + 1, int(np.searchsorted(work, work[at] - size[at] + NODES_AT_ONCE)))
        query, found = index.pairs(np.arange(at, min(to, len(codes))), root[at:to], max_bits)
        labels = joined_labels(labels, query, found)
        at = to
    moved = labels != np.arange(len(codes))
    return codes[moved], codes[labels[moved]]


def close_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct fingerprints differing in few bits.

    Every top node fixes all but the ``max_bits`` largest blocks (22 bits for a limit of two),
    which bounds its members however many fingerprints there are.
    """
    masks = block_masks(max_bits)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    nodes = F.explode(
        F.array(*(F.struct(F.lit(i).alias("mask"), F.col("code").bitwiseAND(F.lit(m)).alias("shared")) for i, m in enumerate(signed)))
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        for batch in chain(batches, [None]):
            if batch is not None:
                held = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns)]
            mask, shared, codes = held
            new = np.r_[True, (mask[1:] != mask[:-1]) | (shared[1:] != shared[:-1])][: len(mask)]
            cut = len(mask) if batch is None else int(np.flatnonzero(new)[-1]) if len(mask) else 0
            group = np.cumsum(new)[:cut]
            several = np.bincount(group, minlength=1)[group] > 1
            if several.any():
                a, b = links_in_groups(group[several], codes[:cut][several].view(np.uint64), max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])
            held = [h[cut:] for h in held]

    placed = distinct.select(nodes.alias("n"), "code").select("n.mask", "n.shared", "code")
    return placed.repartition("mask", "shared").sortWithinPartitions("mask", "shared").mapInArrow(search, "a long, b long").distinct()


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and the
    component is named by the smallest doc_id that links reach. A null text counts as empty,
    and documents without words are linked like any others. Rows without a doc_id are
    grouped too, but name no component; a group of such rows alone has a null component.
    Copies enter the index once, as one fingerprint.
    """
    rows = plain(documents, "doc_id", "text").select("doc_id", fingerprints(F.col("text"), shingle_words).alias("code"))
    rows = stored(rows, "fingerprints")
    classes = stored(rows.groupBy("code").agg(F.min("doc_id").alias("first")), "classes")
    roots = stored(connected_components(close_fingerprints(classes.select("code"), max_bits)), "roots")
    linked = roots.join(classes, roots.node == classes.code).groupBy("root").agg(F.min("first").alias("component_id"))
    named = roots.join(linked, "root").select(F.col("node").alias("code"), "component_id")
    groups = stored(
        classes.join(named, "code", "left").select("code", F.coalesce("component_id", "first").alias("component_id")), "groups"
    )
    return rows.join(groups, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )
