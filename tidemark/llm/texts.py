"""Helpers shared by the text operators: chunks of a column, words, bounded samples."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters of text that a Python worker handles at a time.
CHUNK_CHARS = 4_000_000
# Distinct words whose scores a Python worker remembers.
MEMO_SIZE = 500_000
# Runs of letters.
LETTERS = re.compile(r"[^\W\d_]+")
# Words as runs of ASCII letters and digits and any non-ASCII character; A-Z is lower-cased.
SEPARATOR_BYTES = bytes(c for c in range(128) if not chr(c).isalnum())
WORD_TABLE = bytes(32 if c in SEPARATOR_BYTES else c + 32 if 65 <= c <= 90 else c for c in range(256))


def chunks(texts: pd.Series, chars: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """Consecutive texts (null: empty), cut so that a chunk holds one text or few characters."""
    part: list[str] = []
    size = 0
    for text in texts:
        text = text or ""
        if part and size + len(text) > chars:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def ascii_words(text: str) -> list[bytes]:
    """Lower-cased words of a text, as UTF-8 bytes."""
    return text.encode(errors="replace").translate(WORD_TABLE).split()


def word_lists(text: bytes, size: int = CHUNK_CHARS) -> Iterator[list[bytes]]:
    """Words between blanks (space, tab to carriage return), from about ``size`` bytes at a time."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + size) if len(text) - start > size else -1
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def known_values(words: set[str], memo: dict[str, object], value_of: Callable[[str], object]) -> dict[str, object]:
    """The memo after it has learnt the value of every given word; it starts anew when full."""
    if len(memo) + len(words) > MEMO_SIZE:
        memo.clear()
    for word in words - memo.keys():
        memo[word] = value_of(word)
    return memo


def sampled(frame: DataFrame, rows: int, *key: str) -> DataFrame:
    """About ``rows`` rows of a table, chosen by a hash of their key; all of a smaller table.

    The expected size is ``rows`` whatever the size of the table. The choice is repeatable.
    """
    total = frame.count()
    if total <= rows:
        return frame
    return frame.where(F.pmod(F.xxhash64(*key), F.lit(1_000_000)) < int(1_000_000 * rows / total) + 1)


def sent_to_workers(frame: DataFrame, model: object) -> Callable[[], object]:
    """Broadcast a model's state; the function returned builds the model in a worker."""
    state, kind = frame.sparkSession.sparkContext.broadcast(vars(model)), type(model)

    def restored() -> object:
        model = kind.__new__(kind)
        vars(model).update(state.value)
        return model

    return restored


def softmax(scores: np.ndarray) -> np.ndarray:
    grown = np.exp(scores - scores.max(axis=1, keepdims=True))
    return grown / grown.sum(axis=1, keepdims=True)


def plain(documents: DataFrame, *names: str) -> DataFrame:
    """The named columns alone, so that other columns of a table cannot clash with results."""
    return documents.select(*(F.col(f"`{n}`") for n in names))


def text_of(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
