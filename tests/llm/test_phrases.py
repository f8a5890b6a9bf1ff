"""Phrase mining against plain counting, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidemark.llm import phrases

DOCS = "doc_id long, text string, lang string, phrase string, count int"
A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made up: few words in many orders, fixed phrases, odd blanks and breaks, nulls."""
    rng = random.Random(2)
    words = ["New", "york", "times", "a", "é", "the", "of", "x\x1fy", " ", "b", "c", "D"]
    fixed = ["new york times", "of the", "ad hoc", "a b c"]
    texts = [None, "", " .. ", "one", "a a a a a a a a a a a a a", "a.b"] * 2
    for _ in range(200):
        parts = [rng.choice(words if rng.random() < 0.7 else fixed) for _ in range(rng.randint(1, 40))]
        texts.append("".join(p + rng.choice((" ", " ", " ", "  ", "\t", ", ", ".\n", "\r", "!")) for p in parts))
    return [(i, t, rng.choice(("en", "en", "fr", None, "und")), "clash", 1) for i, t in enumerate(texts)]


def expected(rows: list[tuple], threshold: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    total: Counter = Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(A_TO_Z)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= threshold}
        scored = []
        for p, a in candidates.items():
            if any(100 * b >= 50 * a for q, b in candidates.items() if len(q) > len(p) and p in (q[:2], q[1:])):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("top", (2000, 5))
def test_phrases_equal_plain_counting(spark, rows, top):
    found = phrases.collocations(spark.createDataFrame(rows, DOCS).repartition(6), top=top)
    assert sorted(map(tuple, found.collect())) == expected(rows, 10, top)


def test_short_stretches_lose_no_phrase(monkeypatch):
    """Stretches of a few words, cut inside phrases, give the same counts as one."""
    import pyarrow as pa

    text = "a b c a b, c d a b c. " * 30
    batch = pa.RecordBatch.from_arrays([pa.array(["en", "fr", "en"]), pa.array([text, text, "a b"])], names=["lang", "text"])

    def counted() -> Counter:
        out: Counter = Counter()
        for lang, grams in phrases.word_stretches(iter([batch])):
            names = grams.phrases(np.arange(len(grams.keys)))[0].to_pylist()
            out.update({(lang, n): int(c) for n, c in zip(names, grams.counts)})
        return out

    whole = counted()
    monkeypatch.setattr(phrases, "TEXT_AT_ONCE", 7)
    assert counted() == whole
    assert whole["en", "a b"] == 91 and whole["en", "b c a"] == 30


def test_frequent_keys_survive_any_merging():
    """Summaries with more counters than mass over threshold never lose a frequent key."""
    rng = np.random.default_rng(4)
    stream = np.r_[rng.integers(0, 5000, 20_000), np.repeat(np.arange(6000, 6040), 10)].astype(np.uint32)
    rng.shuffle(stream)
    capacity = len(stream) // 10 + 1
    keys, counts = np.empty(0, np.uint32), np.empty(0, np.int64)
    for part in np.array_split(stream, 37):
        keys, counts = phrases.merged(np.r_[keys, part], np.r_[counts, np.ones(len(part), np.int64)], capacity)
        assert len(keys) <= capacity
    exact = Counter(stream.tolist())
    assert {k for k, n in exact.items() if n >= 10} <= set(keys.tolist())
    assert len(keys) < len(exact)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).count() == 0


def test_only_frequent_keys_pass_the_filter():
    """Rare n-grams set no bits, so that the filter stays sparse however many there are."""
    import pyarrow as pa

    text = "a b c. " * 10 + " ".join(f"w{i}" for i in range(3000))
    batch = pa.RecordBatch.from_arrays([pa.array(["en"]), pa.array([text])], names=["lang", "text"])
    counters = pa.Table.from_batches(phrases.summaries(1)(iter([batch])))
    assert counters["keys"].null_count == 1 and counters["mass"][0].as_py() == 30 + 20 + 10 + 3 * 3000 - 3
    found = list(phrases.survivors(10, 1 << 20)(iter(counters.to_batches())))
    assert sum(b.bit_count() for b in found[0]["bits"][0].as_py()) <= 6 * len(phrases.SLOT_FACTORS)
