"""Language identification by words, backing off to character n-grams.

A word seen in training scores by its log frequency in every language. An unseen word is
scored by its longest known character n-grams: four characters, then three, two, one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tidemark.llm.texts import LETTERS, chunks, known_values, plain, sent_to_workers, softmax

UNDETERMINED = "und"
ORDERS = (4, 3, 2, 1)
PREDICTION = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])


def grams(word: str, order: int) -> list[str]:
    """Character n-grams of a word; orders above one also see where it starts and ends."""
    text = word if order == 1 else f"^{word}$"
    return [text[i : i + order] for i in range(len(text) - order + 1)]


def term_counts(labelled: DataFrame) -> DataFrame:
    """Counts of words (order 0) and character n-grams per language, summed per batch first."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found: Counter = Counter()
            for lang, text in zip(frame.lang, frame.text):
                for word, n in Counter(LETTERS.findall(text.lower())).items():
                    found[lang, 0, word] += n
                    for order in ORDERS:
                        for gram in grams(word, order):
                            found[lang, order, gram] += n
            yield pd.DataFrame([(*k, n) for k, n in found.items()], columns=["lang", "n", "term", "seen"])

    counted = labelled.mapInPandas(count, "lang string, n int, term string, seen long")
    return counted.groupBy("lang", "n", "term").agg(F.sum("seen").alias("seen"))


class Model:
    """Log frequencies per language of words and n-grams seen at least twice."""

    def __init__(self, counts: list[tuple[str, int, str, int]]):
        self.languages = sorted({lang for lang, *_ in counts})
        at = {lang: i for i, lang in enumerate(self.languages)}
        totals = {n: np.ones(len(at)) for n in (0, *ORDERS)}
        tables: dict[int, dict[str, np.ndarray]] = {n: {} for n in (0, *ORDERS)}
        for lang, n, term, seen in counts:
            totals[n][at[lang]] += seen
            tables[n].setdefault(term, np.zeros(len(at)))[at[lang]] += seen
        self.tables = {
            n: {t: tuple(np.log((c + 0.05) / totals[n])) for t, c in table.items() if c.sum() > 1}
            for n, table in tables.items()
        }
        self.prior = tuple(np.log(totals[0] / totals[0].sum()))

    def word_score(self, word: str) -> tuple[float, ...]:
        known = self.tables[0].get(word)
        if known is not None:
            return known
        for order in ORDERS:
            table = self.tables[order]
            found = [table[g] for g in grams(word, order) if g in table]
            if found:
                return tuple(sum(x) / len(found) for x in zip(*found))
        return (0.0,) * len(self.languages)

    def predict(self, texts: list[str], memo: dict[str, tuple[float, ...]]) -> pd.DataFrame:
        words = [LETTERS.findall(t.lower()) for t in texts]
        words = [w if all(map(str.isalpha, w)) else [x for x in w if any(map(str.isalpha, x))] for w in words]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        langs = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        full = np.flatnonzero(sizes)
        if len(full) and self.languages:
            codes, distinct = pd.factorize(np.fromiter(chain.from_iterable(words), object, sizes.sum()))
            known = known_values(set(distinct), memo, self.word_score)
            table = np.array([known[w] for w in distinct])
            starts = (np.cumsum(sizes) - sizes)[full]
            summed = np.stack([np.add.reduceat(table[:, k][codes], starts) for k in range(table.shape[1])], axis=1)
            chances = softmax(summed + np.array(self.prior))
            langs[full] = np.array(self.languages, object)[chances.argmax(axis=1)]
            scores[full] = chances.max(axis=1)
        return pd.DataFrame({"lang": langs, "score": scores})


def fit(labelled: DataFrame, docs_per_language: int = 1_500) -> Model:
    """Learn from about ``docs_per_language`` documents of each language.

    ``labelled`` has text and lang; rows where either is null are left out. The model, which
    the driver holds, depends on that bound and not on the size of the table.
    """
    rows = plain(labelled, "text", "lang").dropna()
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    bound = [
        (F.col("lang") == lang) & (F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < math.ceil(1e6 * docs_per_language / n))
        for lang, n in sizes.items()
    ]
    chosen = rows.where(F.coalesce(*(F.when(b, True) for b in bound), F.lit(False)))
    kept = term_counts(chosen).where("seen > 1").toArrow()
    return Model(list(zip(*(c.to_pylist() for c in kept.columns))))


def predictor(frame: DataFrame, model: Model) -> Callable[[Column], Column]:
    """A function from a text column to a struct of the likeliest language and its probability.

    Null texts and texts without a letter are ``und`` with score zero.
    """
    restored = sent_to_workers(frame, model)

    @F.pandas_udf(PREDICTION)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model, memo = restored(), {}
        for batch in batches:
            parts = [model.predict(texts, memo) for texts in chunks(batch)]
            yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"lang": [], "score": []})

    return predict
