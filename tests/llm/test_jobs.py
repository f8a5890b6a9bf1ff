"""Every column that the corpus jobs report, against plain Python on small made-up tables."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest

from tidemark.llm import jobs


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made up: prose, copies, a shared passage, benchmark text inside long and short documents, odd texts."""
    rng = random.Random(21)
    words = ["".join(rng.choice("abcdefgé") for _ in range(rng.randint(2, 7))) for _ in range(500)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, item, same = prose(70), prose(13), prose(120)
    out = [None, "", "...", "one two", same, same, same + " end", "a b\n" * 60, *(prose(60) for _ in range(12))]
    out += [f"{prose(30)} {passage} {prose(9)}", f"{passage} {prose(40)}", f"{prose(40)} {re.sub("[a-z]", lambda m: m[0].upper(), item)} {prose(40)}", f"{prose(400)} {item}", item]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    rows = [(i, t, "de" if i % 2 else "en") for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{path}/documents.parquet")
    bench = [(10, texts[max(texts)]), (9, texts[max(texts)] + " more"), (3, "one TWO"), (4, None)]
    spark.createDataFrame(bench, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(8, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def blank_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_contamination(spark, folder, texts):
    last = max(texts)
    item = texts[last].split()
    for r in jobs.find_contamination(spark, folder).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[r.doc_id] or "").lower())
        whole = any(words[i : i + 13] == item for i in range(len(words)))
        short = any(words[i : i + 2] == ["one", "two"] for i in range(len(words)))
        items, hit = ["10", "9"] * whole + ["3"] * short, 13 * whole + 2 * short
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (len(words), hit, len(items), sha(",".join(items)))
        # The item within 400 other words is less than a twentieth of the document.
        assert r.contaminated == (r.doc_id in (3, last - 2, last))


def test_repeated_passages(spark, folder, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(b[i : i + 200] for b in data.values() for i in range(len(b) - 199))
    rows = jobs.remove_repeated_passages(spark, folder).collect()
    assert len(rows) == len(data) and sum(r.n_removed for r in rows) > 1000
    for r in rows:
        b, gone = data[r.doc_id], set()
        for i in range(len(b) - 199):
            if seen[b[i : i + 200]] > 1:
                gone.update(range(i, i + 200))
        kept = bytes(c for i, c in enumerate(b) if i not in gone)
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(b), len(gone), sum(i - 1 not in gone for i in gone), sha(kept))


def test_copied_passages(spark, folder, texts):
    first: dict[tuple, int] = {}
    for doc, text in texts.items():
        words = blank_words(text)
        for i in range(len(words) - 49):
            first.setdefault(tuple(words[i : i + 50]), doc)
    rows = jobs.remove_copied_passages(spark, folder).collect()
    assert len(rows) == len(texts) and sum(r.n_removed for r in rows) > 200
    for r in rows:
        words, gone = blank_words(texts[r.doc_id]), set()
        for i in range(len(words) - 49):
            if first[tuple(words[i : i + 50])] < r.doc_id:
                gone.update(range(i, i + 50))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(words), len(gone), sha(kept))


def test_quality(spark, folder, texts):
    for r in jobs.judge_quality(spark, folder).collect():
        text, words = texts[r.doc_id] or "", blank_words(texts[r.doc_id])
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if blank_words(line)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == expected
        # One label certifies no cutoff, so the base rules decide alone.
        assert r.kept == (not failed)


def test_languages(spark, folder, texts):
    for r in jobs.identify_languages(spark, folder).collect():
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert r.lang_pred in (("de", "en") if re.search(r"[a-z]", texts[r.doc_id] or "") else ("und",))
        assert 0 <= r.score <= 1


def test_pieces(spark, folder, texts):
    rows = jobs.encode_documents(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(texts)
    assert all(r.lossless and r.n_pieces == len(r.ids) and (r.n_pieces > 0) == bool(texts[r.doc_id]) for r in rows)
