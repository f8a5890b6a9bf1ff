"""Removal of copied passages against brute force, on made-up documents."""

from __future__ import annotations

import random

from tidemark.llm import copied_passages, texts

DOCS = "doc_id long, text string, mark string, kept int, row int, seed string"


def made_up_documents() -> list[tuple]:
    """Made up: copies, near copies, passages shared at several places, periodic and odd texts."""
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdé,") for _ in range(rng.randint(1, 5))) for _ in range(300)]
    prose = lambda n: [rng.choice(words) for _ in range(n)]
    shared = [prose(n) for n in (49, 50, 51, 80, 400)]
    out: list[str | None] = [None, "", " \n", "one", "a " * 400, "a b " * 100, "a " * 60, " ".join(prose(49))]
    for _ in range(60):
        parts = [prose(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(shared)
            cut = rng.randint(0, 20)
            parts += [passage[cut:] if rng.random() < 0.4 else passage[: len(passage) - cut], prose(rng.choice((0, 1, 30)))]
        out.append(rng.choice((" ", "\n", "\t ")).join(w for part in parts for w in part))
    out += out[20:30] + [out[30].replace(" ", "  ", 2), out[31]]
    ids = rng.sample(range(1000), len(out))
    ids[-1], ids[-3], ids[-4] = ids[31], None, ids[-5]
    return [(i, t, "clash", 1, 2, "x") for i, t in zip(ids, out)]


def split(text: str | None) -> list[str]:
    return [w.decode() for w in (text or "").encode().split()]


def expected(rows: list[tuple], length: int) -> list[tuple]:
    first: dict[tuple, int] = {}
    for doc, text, *_ in rows:
        words = split(text)
        for i in range(len(words) - length + 1 if doc is not None else 0):
            window = tuple(words[i : i + length])
            first[window] = min(doc, first.get(window, doc))
    out = []
    for doc, text, *_ in rows:
        words, gone = split(text), set()
        for i in range(len(words) - length + 1 if doc is not None else 0):
            if first[tuple(words[i : i + length])] < doc:
                gone.update(range(i, i + length))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((doc, kept, len(words), len(gone), sum(i - 1 not in gone for i in gone)))
    return sorted(out, key=repr)


def test_words_in_windows_of_earlier_documents_go(spark):
    rows = made_up_documents()
    out = copied_passages.without_copied_passages(spark.createDataFrame(rows, DOCS).repartition(4))
    assert out.columns == ["doc_id", "text", "mark", "row", "seed", "kept"]
    got = sorted(((r.doc_id, r.kept.text, r.kept.words, r.kept.removed, r.kept.passages) for r in out.collect()), key=repr)
    assert got == expected(rows, 50)
    assert sum(r[3] for r in got) > 2000


def test_chunks_of_a_text_hold_every_window_once(monkeypatch):
    hashes = copied_passages.WordHashes().of(" ".join(map(str, range(300))).encode())
    monkeypatch.setattr(copied_passages, "CHUNK_WINDOWS", 7)
    parts = list(copied_passages.reaches(hashes, 50))
    assert [w for starts, sizes, *_ in parts for a, n in zip(starts, sizes) for w in range(a, a + n)] == list(range(251))


def test_no_documents(spark):
    assert copied_passages.without_copied_passages(spark.createDataFrame([], DOCS)).count() == 0


def test_words_are_the_same_whatever_the_size_of_the_parts():
    text = "  é a\tb\n c  dd " * 9
    for size in (1, 5, 1000):
        assert [w for part in texts.word_lists(text.encode(), size) for w in part] == text.encode().split()
