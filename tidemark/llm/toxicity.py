"""Toxicity by a chain of linear classifiers.

Categories are predicted one after the other. Each logistic model reads the words and
character 4-grams of a text, and the probabilities of the categories before it. It is
trained on probabilities predicted out of fold, which err as they will on new texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import LETTERS, chunks, known_values, plain, sampled, sent_to_workers

FOLDS = 3
FEATURES_PER_CATEGORY = 600


def word_terms(word: str) -> list[str]:
    """The word itself and the 4-grams of the marked word."""
    marked = f"^{word}$"
    return [word, *(marked[i : i + 4] for i in range(len(marked) - 3))]


def doc_terms(text: str) -> set[str]:
    return {t for w in set(LETTERS.findall(text.lower())) for t in word_terms(w)}


def informative_terms(labelled: DataFrame, categories: Sequence[str], per_category: int) -> list[str]:
    """Terms whose share of documents differs most between the two labels of a category."""
    names = list(categories)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            every: Counter = Counter()
            positive = {c: Counter() for c in names}
            for row in frame.itertuples(index=False):
                terms = doc_terms(row.text)
                every.update(terms)
                for c in names:
                    if getattr(row, c):
                        positive[c].update(terms)
            yield pd.DataFrame(
                {"term": list(every), "docs": list(every.values())} | {c: [positive[c][t] for t in every] for c in names}
            )

    counted = labelled.mapInPandas(count, "term string, docs long, " + ", ".join(f"`{c}` long" for c in names))
    summed = counted.groupBy("term").agg(F.sum("docs").alias("docs"), *(F.sum(c).alias(c) for c in names))
    sizes = labelled.agg(F.count("*").alias("docs"), *(F.sum(c).alias(c) for c in names)).first()
    found: dict[str, None] = {}
    for c in names:
        positives = max(sizes[c] or 0, 1)
        others = max(sizes["docs"] - positives, 1)
        gap = F.col(c) / positives - (F.col("docs") - F.col(c)) / others
        rows = summed.where("docs > 1").orderBy(F.desc(gap * gap / F.col("docs")), "term").limit(per_category)
        found.update(dict.fromkeys(r.term for r in rows.select("term").collect()))
    return list(found)


def fit_linear(rows: np.ndarray, cols: np.ndarray, extra: np.ndarray, target: np.ndarray, width: int) -> np.ndarray:
    """Logistic regression with a squared penalty, by accelerated gradient steps.

    ``rows`` and ``cols`` name the terms present; ``extra`` has the dense columns. A term is
    scaled by the log ratio of its shares in both classes, so that common words weigh
    little from the start. The last weight is the intercept.
    """
    n, positives = len(target), target.sum()
    with_label = np.bincount(cols, target[rows], width)
    without = np.bincount(cols, minlength=width) - with_label
    ratio = np.log((with_label + 0.5) / (positives + 1)) - np.log((without + 0.5) / (n - positives + 1))
    values, dense = ratio[cols], np.column_stack([extra, np.ones(n)])

    def linear(weights: np.ndarray) -> np.ndarray:
        return np.bincount(rows, weights[:width][cols] * values, n) + dense @ weights[width:]

    def slope(error: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(cols, error[rows] * values, width), error @ dense]) / n

    steepest = np.ones(width + dense.shape[1])
    for _ in range(12):
        steepest = slope(linear(steepest / np.linalg.norm(steepest)))
    rate = 3 / np.linalg.norm(steepest)
    penalty = np.full(len(steepest), 1 / n)
    penalty[-1] = 0
    weights = moved = np.zeros(len(steepest))
    for step in range(100):
        error = 1 / (1 + np.exp(-np.clip(linear(moved), -30, 30))) - target
        new = moved - rate * (slope(error) + penalty * moved)
        moved = new + step / (step + 3) * (new - weights)
        weights = new
    weights[:width] *= ratio
    return weights


class Chain:
    """The terms and one weight vector per category, in order."""

    def __init__(self, categories: Sequence[str], terms: list[str]):
        self.categories, self.terms = list(categories), {t: i for i, t in enumerate(terms)}
        self.weights: list[np.ndarray] = []

    def word_columns(self, word: str) -> tuple[int, ...]:
        return tuple(self.terms[t] for t in word_terms(word) if t in self.terms)

    def present(self, texts: list[str], memo: dict[str, tuple[int, ...]]) -> tuple[np.ndarray, np.ndarray]:
        """Text number and term number of every term that occurs in a text."""
        words = [set(LETTERS.findall(t.lower())) for t in texts]
        known = known_values(set().union(*words), memo, self.word_columns)
        found = [{c for w in own if (cols := known[w]) for c in cols} for own in words]
        rows = np.repeat(np.arange(len(texts)), [len(f) for f in found])
        return rows, np.array([c for f in found for c in f], np.int64)

    def probability(self, weights: np.ndarray, rows: np.ndarray, cols: np.ndarray, extra: np.ndarray) -> np.ndarray:
        n, width = len(extra), len(self.terms)
        linear = np.bincount(rows, weights[:width][cols], n) + np.column_stack([extra, np.ones(n)]) @ weights[width:]
        return 1 / (1 + np.exp(-np.clip(linear, -30, 30)))

    def train(self, texts: list[str], labels: np.ndarray) -> None:
        """Fit the chain; later categories see out-of-fold probabilities of earlier ones."""
        rows, cols = self.present(texts, {})
        n, width = len(texts), len(self.terms)
        fold = np.arange(n) % FOLDS
        earlier = np.zeros((n, 0))
        for k in range(len(self.categories)):
            target = labels[:, k].astype(float)
            self.weights.append(fit_linear(rows, cols, earlier, target, width))
            held_out = np.zeros(n)
            for f in range(FOLDS if k + 1 < len(self.categories) else 0):
                inside = fold[rows] != f
                place = np.cumsum(fold != f) - 1
                part = fit_linear(place[rows[inside]], cols[inside], earlier[fold != f], target[fold != f], width)
                held_out[fold == f] = self.probability(part, rows, cols, earlier)[fold == f]
            earlier = np.column_stack([earlier, held_out])

    def predict(self, texts: list[str], memo: dict[str, tuple[int, ...]]) -> np.ndarray:
        rows, cols = self.present(texts, memo)
        earlier = np.zeros((len(texts), 0))
        for weights in self.weights:
            earlier = np.column_stack([earlier, self.probability(weights, rows, cols, earlier)])
        return earlier


def fit(documents: DataFrame, labels: DataFrame, categories: Sequence[str], labelled_docs: int = 6_000) -> Chain:
    """Train on about ``labelled_docs`` labelled documents, whatever the number of labels.

    ``labels`` has doc_id and a 0/1 column per category; rows with a null are left out, and
    of several rows for one document the larger value counts. The chosen labels are few by
    that bound, so they are sent to the documents instead of shuffling the texts.
    """
    usable = plain(labels, "doc_id", *categories).dropna()
    chosen = sampled(usable, labelled_docs, "doc_id").groupBy("doc_id").agg(*(F.max(c).cast("int").alias(c) for c in categories))
    rows = plain(documents, "doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id").select("text", *categories)
    chain = Chain(categories, informative_terms(rows, categories, FEATURES_PER_CATEGORY))
    held = rows.toArrow()
    if len(held):
        chain.train(held["text"].to_pylist(), np.column_stack([held[c].to_numpy() for c in categories]))
    return chain


def predictor(frame: DataFrame, chain: Chain) -> Callable[[Column], Column]:
    """A function from a text column to a struct with the probability of each category.

    Null texts count as empty. A chain trained without labels gives zero for every category.
    """
    restored = sent_to_workers(frame, chain)
    names = chain.categories

    @F.pandas_udf(", ".join(f"`{c}` double" for c in names))
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model, memo = restored(), {}
        for batch in batches:
            parts = [model.predict(texts, memo) if model.weights else np.zeros((len(texts), len(names))) for texts in chunks(batch)]
            yield pd.DataFrame(np.concatenate(parts) if parts else np.zeros((0, len(names))), columns=names)

    return predict
