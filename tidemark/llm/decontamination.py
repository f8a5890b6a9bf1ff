"""Benchmark passages in training documents, by Wu-Manber multi-pattern search over words.

Patterns are the windows of consecutive words of every benchmark item. A table gives, for the
last words seen, how far the search may jump because no pattern can end sooner. Where it may
not jump, the patterns that end with these words are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.llm.texts import ascii_words, plain

BLOCK_WORDS = 3
# Bytes of benchmark text that are searched for in one pass over the documents.
BYTES_PER_PASS = 32_000_000
FOUND = "n_words long, starts array<int>, ends array<int>, items array<string>"


class PatternSearch:
    """Shift and suffix tables for patterns of at least as many words as the shortest one."""

    def __init__(self, patterns: dict[tuple[bytes, ...], set[str]]):
        self.patterns = patterns
        self.reach = min(map(len, patterns))
        self.block = min(BLOCK_WORDS, self.reach)
        self.jump = self.reach - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[bytes, list[tuple[bytes, ...]]]] = {}
        for pattern in patterns:
            for end in range(self.block, self.reach + 1):
                words = pattern[end - self.block : end]
                self.shifts[words] = min(self.shifts.get(words, self.jump), self.reach - end)
            bucket = self.buckets.setdefault(pattern[self.reach - self.block : self.reach], {})
            bucket.setdefault(pattern[0], []).append(pattern)

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """Start, end and items of every place where a pattern stands."""
        end, size, block, reach, shifts, jump = self.reach, len(words), self.block, self.reach, self.shifts, self.jump
        while end <= size:
            last = tuple(words[end - block : end])
            shift = shifts.get(last, jump)
            if shift:
                end += shift
                continue
            start = end - reach
            for pattern in self.buckets.get(last, {}).get(words[start], ()):
                if tuple(words[start : start + len(pattern)]) == pattern:
                    yield start, start + len(pattern), self.patterns[pattern]
            end += 1


def searches(items: list[tuple[str, str]], window: int) -> list[PatternSearch]:
    """One search for whole windows, and one for items shorter than a window."""
    whole: dict[tuple[bytes, ...], set[str]] = {}
    short: dict[tuple[bytes, ...], set[str]] = {}
    for item, text in items:
        words = ascii_words(text)
        for start in range(max(len(words) - window, 0) + 1 if words else 0):
            pattern = tuple(words[start : start + window])
            (whole if len(pattern) == window else short).setdefault(pattern, set()).add(item)
    return [PatternSearch(p) for p in (whole, short) if p]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with overlapping and touching ones joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def overlaps(frame: DataFrame, items: list[tuple[str, str]], window: int, text: str) -> Column:
    """Per text: its number of words, the word spans where windows occur, and their items."""
    shared = frame.sparkSession.sparkContext.broadcast(items)

    @F.pandas_udf(FOUND)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tables = searches(shared.value, window)
        for batch in batches:
            rows = []
            for value in batch:
                words = ascii_words(value or "")
                found = [o for table in tables for o in table.occurrences(words)]
                spans = merged([(s, e) for s, e, _ in found])
                rows.append((len(words), [s for s, _ in spans], [e for _, e in spans], sorted(set().union(*(i for *_, i in found)))))
            yield pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items"])

    return find(F.col(text))


def with_overlap(documents: DataFrame, benchmark: DataFrame, name: str, window: int = 13, text: str = "text") -> DataFrame:
    """The documents with a struct column ``name``: n_words, n_hit and the sorted items found.

    A word is hit if it lies in any occurrence of a window of ``window`` words of an item; an
    item with fewer words is one window. Null texts have no words, and an item without an id
    is reported as an empty string. Documents are never shuffled. A benchmark larger than
    ``BYTES_PER_PASS`` is searched for in several passes, whose results are joined per row.
    """
    rows = plain(benchmark, "item_id", "text").where("text is not null").select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text"
    )
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // BYTES_PER_PASS
    part = F.pmod(F.xxhash64("item", "text"), F.lit(passes))
    found = [f"{name}_{k}" for k in range(passes)]
    for k, column in enumerate(found):
        items = [tuple(r) for r in rows.where(part == k).collect()]
        documents = documents.withColumn(column, overlaps(documents, items, window, text))
        if k + 1 < passes:
            documents = stored(documents, "overlap")
    spans = F.flatten(F.array(*(F.arrays_zip(f"{c}.starts", f"{c}.ends") for c in found)))
    hit = F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["starts"], s["ends"] - 1))))
    items = F.array_sort(F.array_distinct(F.flatten(F.array(*(f"{c}.items" for c in found)))))
    total = F.struct(
        F.col(f"{found[0]}.n_words").alias("n_words"), F.size(hit).cast("long").alias("n_hit"), items.alias("items")
    )
    return documents.withColumn(name, total).drop(*found)


def is_contaminated(overlap: str, share: int = 20) -> Column:
    """Whether at least one word in ``share`` is hit."""
    hit = F.col(f"{overlap}.n_hit")
    return (hit > 0) & (hit * share >= F.col(f"{overlap}.n_words"))
