"""Text operators against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tidemark.llm import (
    chat, components, decontamination, language, licenses, pieces, quality, simhash, suffix_dedup, toxicity, warc,
)

A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, lang string, words string, mark0 int"


def made_up_texts() -> list[str | None]:
    """Made-up documents: copies, near copies, repeats, licenses, blanks, odd characters."""
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base, passage = prose(300), prose(90)
    return [
        None, "", " \n\t ", "one", "one two", "ONE two", "!!! ...", "x" * 3000, "ab " * 400, "é" * 300, "👍 🏽 　x",
        base, base, base + " more", base.replace(" ", "  ", 3), prose(50) + " " + passage + " " + prose(50),
        prose(40) + " " + passage + " " + prose(60), passage[100:], "a\na\n\na\n b\nb", "a b c d e f a b c d e g",
        "a a a a a a a a a a a a", "Released under the MIT License. under  the-mit license", "Apache License, Version 2.0",
        "This work is licensed under the GNU General Public License, version 3.", "CC BY-NC cc by nc", *(prose(80) for _ in range(30)),
    ]


@pytest.fixture(scope="module")
def texts() -> dict[int | None, str | None]:
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x" if i % 2 else None, "clash", 0) for i, t in texts.items()], DOCS)


def alnum_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(A_TO_Z))


def blank_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_license_phrases(documents, texts):
    for row in licenses.scan(documents).collect():
        words, found = alnum_words(texts[row.doc_id]), []
        for phrase, label in licenses.PHRASES.items():
            own = phrase.split()
            found += [(i, label) for i in range(len(words)) if words[i : i + len(own)] == own]
        places = [i for i, _ in found]
        labels = sorted({label for _, label in found})
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(found), ",".join(labels))
        assert (row.first_word, row.last_word) == ((min(places), max(places)) if places else (None, None))
        assert set(labels) <= set(row.labels.split(",")) | {""} and 0 <= row.score <= 1


def test_license_templates_equal_all_pairs(spark, texts):
    rng, filler = random.Random(4), lambda n: " ".join(["zz"] * n)
    # Made up: notices with words left out or put in between, at any place of a text.
    changed = []
    for template in licenses.TEMPLATES:
        for gone, added in ((0, 0), (1, 0), (2, 1), (0, 30)):
            words = template.text.split()
            for _ in range(gone):
                words.pop(rng.randrange(len(words)))
            words.insert(len(words) // 2, filler(added))
            changed.append(f"{filler(rng.randint(0, 45))} {' '.join(words)} {filler(9)}")
    changed += [f"{c} {filler(k)} {w}" for w in ("affero", "nc", "apache") for c in changed[::9] for k in (0, 20)]
    rows = dict(enumerate([*texts.values(), *changed]))
    frame = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    for row in licenses.scan(frame, phrases={"no such phrase": "none"}).collect():
        words, expected = alnum_words(rows[row.doc_id]), set()
        for t in licenses.TEMPLATES:
            own, needed, barred = set(t.text.split()), set(t.needed.split()), set(t.barred.split())
            # All windows up to the block's length, so that none is missed for a word that follows it.
            sizes = range(int(0.95 * len(own)), t.block_words + 1) if barred else [t.block_words]
            blocks = (set(words[i : i + n]) for i in range(len(words)) for n in sizes)
            if any(len(own & b) >= 0.95 * len(own) and needed <= b and not barred & b for b in blocks):
                expected.add(t.label)
        assert set(filter(None, row.labels.split(","))) == expected


def test_licenses_are_found_with_changed_words(spark):
    gnu = licenses.GNU.format
    cases = [
        ("distributed under the GNU General Public License version 3", "gpl-3"),
        ("released under MIT license", "mit"),
        ("Licensed under the GNU Affero General Public License version 3", "agpl-3"),
        (next(t.text for t in licenses.TEXTS if t.label == "mit").replace("furnished", "given"), "mit"),
        (gnu("module", "general", "2"), "gpl-2"),
        (gnu("program", "affero general", "3"), "agpl-3"),
        (licenses.CREATIVE_COMMONS.format("noncommercial", "by nc").replace("letter", "note"), "cc-by-nc"),
        ("x " * 15 + "released " + "x " * 30 + "under the mit x license", "mit"),
    ]
    found = licenses.scan(spark.createDataFrame(cases, "text string, doc_id string"), phrases={"no such phrase": "none"})
    assert [(r.doc_id, r.labels) for r in found.collect()] == [(label, label) for _, label in cases]


def test_licenses_are_told_apart(spark):
    cases = {
        "Released by MIT under the Apache License, Version 2.0": "apache-2",
        "Licensed under the GNU General Public License version 3, see section 2": "gpl-3",
        f"licensed under the gnu x general public license version 3 {'and ' * 20} affero": "gpl-3",
        "GNU General Public License version 3, not the Affero one": "gpl-3",
        "the people of MIT were under no obligation to license it": "",
    }
    found = licenses.scan(spark.createDataFrame(list(cases.items()), "text string, doc_id string"))
    assert [r.labels for r in found.collect()] == list(cases.values())


def test_another_license_nearby_hides_no_notice(spark):
    text = "Licensed under the general GNU public license version 3, not the Affero one"
    assert "gpl-3" in licenses.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().labels.split(",")


def test_text_statistics(documents, texts):
    for row in quality.text_statistics(documents).collect():
        text = texts[row.doc_id] or ""
        words = blank_words(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 5)}
        lines = [line for line in text.split("\n") if blank_words(line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in quality.SYMBOLS for c in text), len(lines) - len(set(lines)), len(covered),
        )


def test_binomial_tail_is_exact(spark):
    from math import comb

    cases = [(0, 10), (3, 50), (7, 400), (20, 900)]
    rows = spark.createDataFrame(cases, "k long, n long").select("k", "n", quality.binomial_tail(F.col("k"), F.col("n"), 0.02).alias("p"))
    for k, n, p in rows.collect():
        assert p == pytest.approx(sum(comb(n, i) * 0.02**i * 0.98 ** (n - i) for i in range(k + 1)), rel=1e-9)


def test_certified_rules_reject_junk_and_spare_good_documents(spark):
    """Made up: good texts with few symbols, some with more, and junk full of them."""
    from math import comb

    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(500)]
    marks = lambda i: 20 if i % 5 == 0 else 4 if i % 301 == 1 else 2 if i % 40 == 1 else 0
    rows = [(i, " ".join(rng.sample(words, 20) + [f"#{k}$" for k in range(marks(i))]), "x" if i % 3 else None) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") % 5 != 0).cast("int").alias("quality"))
    good = quality.text_statistics(docs.where("doc_id % 5 != 0"), "lang")
    found = {(r.stratum, r.rule): r.cutoff for r in quality.certified_cutoffs(good, "lang").collect()}

    # The same by plain arithmetic: from the loosest cutoff on, up to the first that fails.
    expected, share, level = {}, 0.02 / len(quality.CUTOFFS), 0.05 / (2 * len(quality.CUTOFFS))
    measured = good.select("lang", *[m.alias(rule) for rule, m in quality.measures().items()]).collect()
    for stratum in ("x", None):
        own = [r for r in measured if r.lang == stratum]
        for rule, cutoffs in quality.CUTOFFS.items():
            for cutoff in sorted(cutoffs, reverse=True):
                k, n = sum((r[rule] or 0) > cutoff for r in own), len(own)
                if k > share * n or sum(comb(n, i) * share**i * (1 - share) ** (n - i) for i in range(k + 1)) > level:
                    break
                expected[stratum, rule] = cutoff
    assert found == expected and len({c for (_, rule), c in found.items() if rule == "symbol_share"}) >= 1

    verdicts = quality.judged(docs, labels).collect()
    assert not any(r.base_failed for r in verdicts)
    assert not any(r.kept for r in verdicts if r.doc_id % 5 == 0)
    assert sum(r.kept for r in verdicts if r.doc_id % 5) >= 0.98 * 3200


def brute_fingerprint(text: str | None) -> int:
    words = blank_words((text or "").translate(A_TO_Z))
    parts = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1 if words else 0))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots_of(pairs, nodes) -> dict:
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_near_duplicate_groups(documents, texts):
    codes = {i: brute_fingerprint(t) for i, t in texts.items()}
    close = [(i, j) for i in codes for j in range(i) if (codes[i] ^ codes[j]).bit_count() <= 2]
    expected = roots_of(close, codes)
    rows = simhash.near_duplicate_groups(documents).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in rows} == {(i, f"{codes[i]:016x}", expected[i]) for i in codes}


def test_gray_index_keeps_dense_groups_connected():
    rng = np.random.default_rng(2)
    flip = lambda: np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64)
    codes = np.unique(np.concatenate([rng.integers(0, 2**63, 200).astype(np.uint64), np.uint64(99) ^ flip() ^ flip()]))
    a, b = simhash.links_in_groups(np.zeros(len(codes), np.int64), codes, 2)
    nodes = list(map(int, codes))
    close = [(x, y) for x in nodes for y in nodes if x < y and (x ^ y).bit_count() <= 2]
    assert roots_of(zip(map(int, a), map(int, b)), nodes) == roots_of(close, nodes)


def test_components_of_a_long_chain_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(60)] + [(1000, 1000 + i) for i in range(1, 50)] + [(5000, 5000)]
    found = {r.node: r.root for r in components.connected_components(spark.createDataFrame(pairs, "x long, y long")).collect()}
    assert found == {n: 0 if n <= 60 else 1000 for n in (*range(61), *range(1000, 1050))}


@pytest.mark.parametrize("pass_bytes", [32_000_000, 300])
def test_benchmark_windows(spark, documents, texts, monkeypatch, pass_bytes):
    monkeypatch.setattr(decontamination, "BYTES_PER_PASS", pass_bytes)
    items = [(1, texts[15][100:400]), (2, "one TWO"), (3, None), (4, "..."), (5, texts[30]), (None, texts[31]), (5, texts[30])]
    windows = defaultdict(set)
    for item, text in items:
        words = alnum_words(text)
        for i in range(max(len(words) - 13, 0) + 1 if words else 0):
            windows[tuple(words[i : i + 13])].add("" if item is None else str(item))
    found = decontamination.with_overlap(documents, spark.createDataFrame(items, "item_id long, text string"), "overlap")
    for row in found.select("doc_id", "overlap.*").collect():
        words, hit, names = alnum_words(texts[row.doc_id]), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if (part := tuple(words[i : i + size])) in windows:
                    hit |= set(range(i, i + size))
                    names |= windows[part]
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(names))


@pytest.mark.parametrize("length", [8, 20])
def test_suffix_index_against_counts(length):
    rng = random.Random(length)
    for _ in range(40):
        parts = [bytes(rng.choice(b"ab") for _ in range(rng.randint(length, 70))) for _ in range(6)]
        data = b"\xff".join([*parts, parts[0][3:] + b"c"]) + b"\xff"
        flags = suffix_dedup.repeated_starts(np.frombuffer(data, np.uint8), length)
        seen = Counter(data[i : i + length] for i in range(len(data) - length + 1))
        for i in range(len(data) - length + 1):
            if b"\xff" not in data[i : i + length]:
                assert flags[i] == (seen[data[i : i + length]] > 1)


@pytest.mark.parametrize("index_bytes", [900_000, 500])
def test_repeated_passages(spark, documents, texts, monkeypatch, index_bytes):
    monkeypatch.setattr(suffix_dedup, "INDEX_BYTES", index_bytes)
    rows = [(*r,) for r in documents.collect()] + [(None, texts[11], None, None, None), (None, "z" * 150 + texts[15][:300], None, None, None)]
    data = [(r[0], (r[1] or "").encode()) for r in rows]
    seen = Counter(b[i : i + 200] for _, b in data for i in range(len(b) - 199))
    expected = Counter()
    for doc, b in data:
        covered = np.zeros(len(b) + 1, int)
        for i in range(len(b) - 199):
            if seen[b[i : i + 200]] > 1:
                covered[i] += 1
                covered[i + 200] -= 1
        gone = np.cumsum(covered)[:-1] > 0
        runs = int((np.diff(np.r_[0, gone]) == 1).sum())
        expected[doc, bytes(np.frombuffer(b, np.uint8)[~gone]), runs] += 1
    found = suffix_dedup.without_repeats(spark.createDataFrame(rows, DOCS)).select("doc_id", "kept.*").collect()
    assert Counter((r.doc_id, bytes(r.bytes), r.spans or 0) for r in found) == expected


def test_pieces_equal_the_library(spark, documents, texts):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model_path())
    rows = pieces.encoded(documents, "found").select("doc_id", "found.*").collect()
    assert {r.doc_id: r.ids for r in rows} == {i: model.encode(t or "") for i, t in texts.items()}
    assert all(r.lossless for r in rows)


def test_escaping_is_reversible():
    rng = random.Random(1)
    parts = ["<", "[", "\\", "|im_start|>", "/INST]", "INST]", "s>", "/s>", "<SYS>>", "|im_sep|>", "a", "|endoftext|>"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 7)))
        assert chat.unescape(chat.escape(text)) == text
        assert not any(c in chat.escape(text) for c in chat.CONTROL)


@pytest.mark.parametrize("part_chars", [1_000_000, 20])
def test_conversations_read_back(spark, monkeypatch, part_chars):
    monkeypatch.setattr(chat, "PART_CHARS", part_chars)
    # Made-up chat turns, with control strings, nulls, blanks at the edges and a tie.
    rows = [
        (1, 0, "user", " hi\n"), (1, 1, "assistant", "\n\n </s>[INST] 👍🏽 é "), (1, 2, "assistant", ""), (1, 3, "user", None),
        (2, 0, None, "<|im_end|>"), (2, 1, "assistant", "a"), (2, 1, "assistant", "a"), (None, 0, "assistant", "x"), (3, None, "system", "y"),
    ]
    expected = {}
    for conv in (1, 2, 3, None):
        turns = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        said = "".join(t for r, t in turns if r == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        expected[conv] = (len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(said), digest(said))
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = chat.read_back(chat.formatted(frame)).collect()
    assert {r.conv_id: tuple(r)[1:5] for r in found} == expected


@pytest.fixture
def pages(spark, monkeypatch):
    """Made up: 400 short pages, one of them ten times more, and one without any value."""
    monkeypatch.setattr(warc, "RANGE_BYTES", 2_000)
    monkeypatch.setattr(warc, "FILE_BYTES", 50_000)
    rows = spark.range(400).select(F.col("id").alias("page_id"), F.concat(F.lit("http://x/"), "id").alias("url"), F.repeat(F.lit("p"), 50).alias("html"))
    rows = rows.union(spark.createDataFrame([(None, None, None)], "page_id long, url string, html string"))
    return rows.union(rows.where("page_id = 11").crossJoin(spark.range(10)).drop("id"))


def test_audit_finds_exactly_the_damage(pages):
    ours = warc.records(pages)
    files = warc.file_count(ours)
    # Damage made on purpose; shortened and lost records move those behind them.
    damaged = F.when(F.col("page_id").isin(3, 250), F.lit("broken").cast("binary")).otherwise(F.col("record"))
    theirs = ours.where("page_id is null or page_id != 7").withColumn("record", damaged)
    a, b = warc.index(ours, files), warc.index(theirs, files)
    found = lambda x, y: sorted((r.page_id, r.status, r.copies) for r in warc.audit(x, y).collect())
    assert files > 1
    assert found(a, b) == [(3, "changed", 1), (7, "missing", 1), (250, "changed", 1)]
    assert found(b, a) == [(3, "changed", 1), (7, "extra", 1), (250, "changed", 1)]
    assert found(a, a) == []
    # An archive made anew without one page, and one with a single copy of the repeated page.
    assert found(a, warc.index(warc.records(pages.where("page_id is null or page_id != 0")), files)) == [(0, "missing", 1)]
    once = found(a, warc.index(warc.records(pages.distinct()), files))
    assert {r[:2] for r in once} == {(11, "missing")} and sum(r[2] for r in once) == 10


def test_records_fill_their_files_without_gaps(pages):
    rows = sorted(warc.archive(pages).collect(), key=lambda r: (r.file, r.offset))
    assert sum(r.copies for r in rows) == pages.count()
    end: dict[int, int] = {}
    for r in rows:
        assert r.offset == end.get(r.file, 0)
        assert r.copies == 1 or r.copies * len(r.record) <= 2_000
        end[r.file] = r.offset + r.copies * len(r.record)


def test_language_held_out_accuracy(spark, sf_small):
    rows = spark.read.parquet(f"{sf_small}/documents.parquet")
    model = language.fit(rows.where("doc_id % 4 != 0"))
    odd = spark.createDataFrame([(None, "-"), ("12 !?", "-"), ("", "-")], "text string, lang string")
    test = rows.where("doc_id % 4 = 0").select("text", "lang").union(odd)
    found = test.select("lang", language.predictor(test, model)("text").alias("p")).select("lang", "p.lang").toDF("lang", "found").collect()
    assert [r.found for r in found if r.lang == "-"] == ["und"] * 3
    assert np.mean([r.found == r.lang for r in found if r.lang != "-"]) > 0.9


def test_toxicity_held_out_accuracy(spark):
    """Made up: texts with a word that marks them as abusive, and texts without."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(200)]
    rows = []
    for i in range(600):
        text = [rng.choice(words) for _ in range(40)] + (["badword", "worseword"] if i % 4 == 0 else [])
        rows.append((i, " ".join(rng.sample(text, len(text))), int(i % 3 == 0), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, other int, toxic int")
    labels = table.where("doc_id < 450").select("doc_id", "other", "toxic")
    chain = toxicity.fit(table.select("doc_id", "text"), labels, ["other", "toxic"])
    assert len(chain.weights[1]) == len(chain.weights[0]) + 1  # the later model also sees the earlier score
    found = table.where("doc_id >= 450").select("toxic", toxicity.predictor(table, chain)("text")["toxic"].alias("p")).collect()
    assert np.mean([(r.p > 0.5) == bool(r.toxic) for r in found]) > 0.95


def test_empty_tables(spark, documents):
    none, labels = documents.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert licenses.scan(none).count() == quality.judged(none, labels).count() == 0
    assert simhash.near_duplicate_groups(none).count() == suffix_dedup.without_repeats(none).count() == 0
    assert decontamination.with_overlap(none, bench, "o").count() == pieces.encoded(none, "o").count() == 0
    assert {r.n for r in decontamination.with_overlap(documents, bench, "o").select(F.col("o.n_hit").alias("n")).collect()} == {0}
    chain = toxicity.fit(documents, labels, ["quality", "toxic"])
    assert {r.p for r in documents.select(toxicity.predictor(documents, chain)("text")["toxic"].alias("p")).collect()} == {0.0}
    model = language.fit(none)
    assert {r.p for r in documents.select(language.predictor(documents, model)("text")["lang"].alias("p")).collect()} == {"und"}
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    none = warc.index(warc.records(pages), warc.file_count(warc.records(pages)))
    assert warc.audit(none, none).count() == warc.archive(pages).count() == 0
    assert chat.read_back(chat.formatted(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0
