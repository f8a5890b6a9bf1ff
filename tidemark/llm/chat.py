"""Conversations as training text with a loss mask on the assistant's words.

A conversation is rendered as a whole and encoded once, with the place of every token in the
text. The spans of the assistant turns are sorted, as are the tokens, so binary search gives
the tokens that each span covers. Control strings inside texts are escaped with a backslash
after their first character, which can be undone exactly.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import plain

START, BODY, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings that chat templates and tokenizers commonly treat as control tokens.
CONTROL = (START, BODY, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
BARE = re.compile(r"([<\[])(\\*)(" + "|".join(re.escape(c[1:]) for c in CONTROL) + ")")
TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(BODY)}(.*?){re.escape(END)}", re.DOTALL)
# A longer conversation is rendered in parts of whole turns; control tokens end every part, so
# the tokens are the same.
PART_CHARS = 1_000_000
PARTS = "conv_id long, text string, ids array<int>, starts array<int>, ends array<int>, loss array<boolean>"


def escape(text: str) -> str:
    """Add a backslash inside every control string, however many it already holds."""
    return BARE.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """Take the added backslashes away."""
    return BARE.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of the turns, and where the assistant's words stand in it."""
    parts, spans, size = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{BODY}", escape(text)
        if role == "assistant":
            spans.append((size + len(head), size + len(head) + len(body)))
        parts.append(f"{head}{body}{END}")
        size += len(parts[-1])
    return "".join(parts), spans


def tokenizer(definition: str):
    """A byte-level tokenizer that keeps the template's control strings whole."""
    from tokenizers import AddedToken, Tokenizer, processors

    out = Tokenizer.from_str(definition)
    out.post_processor = processors.ByteLevel(trim_offsets=False)
    out.add_special_tokens([AddedToken(c, normalized=False, special=True) for c in (START, BODY, END)])
    return out


def loss_mask(starts: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens begin inside one of the sorted spans."""
    edges = np.searchsorted(starts, np.array(spans, np.int64).reshape(-1, 2))
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, edges[:, 0], 1)
    np.add.at(change, edges[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def turn_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, list[tuple[str, str]]]]:
    """Turns of one conversation after the other, cut into parts of bounded length."""
    now, turns, size = None, [], 0
    for batch in batches:
        for conv, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if turns and (conv != now or size >= PART_CHARS):
                yield now, turns
                turns, size = [], 0
            now = conv
            turns.append((role, text))
            size += len(text)
    if turns:
        yield now, turns


def formatted(conversations: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``(conv_id, text, ids, starts, ends, loss)``: rendered text, its tokens and their mask.

    Turns are ordered by turn, then role and text; a null role or text is empty. The rows of
    a conversation follow each other in one partition, in order. Rows without a conv_id form
    a conversation of their own. Turns are streamed, so a conversation of any length fits.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    definition = conversations.sparkSession.sparkContext.broadcast(Path(path).read_text())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(definition.value)
        for conv, turns in turn_groups(batches):
            text, spans = render(turns)
            found = encoder.encode(text, add_special_tokens=False)
            places = np.array(found.offsets, np.int32).reshape(-1, 2)
            rows = [found.ids, places[:, 0], places[:, 1], loss_mask(places[:, 0], spans)]
            kinds = [pa.int32(), pa.int32(), pa.int32(), pa.bool_()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([conv], pa.int64()), pa.array([text]), *(pa.array([r], pa.list_(k)) for r, k in zip(rows, kinds))],
                names=["conv_id", "text", "ids", "starts", "ends", "loss"],
            )

    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    turns = plain(conversations, "conv_id", "turn", "role", "text").select("conv_id", "turn", blank("role"), blank("text"))
    placed = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return placed.select("conv_id", "role", "text").mapInArrow(encode, PARTS)


def masked_texts(text: str, starts: list[int], ends: list[int], loss: list[bool]) -> list[str]:
    """The stretches of text under the mask; tokens that share a character count it once."""
    out: list[list[int]] = []
    for start, end, kept in zip(starts, ends, loss):
        if kept and out and start <= out[-1][1]:
            out[-1][1] = max(end, out[-1][1])
        elif kept:
            out.append([start, end])
    return [unescape(text[a:b]) for a, b in out]


def read_back(parts: DataFrame) -> DataFrame:
    """Digests of each conversation, taken from its formatted text and mask alone.

    ``parts`` comes from ``formatted`` and keeps its order.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            values = (now, turns, all_turns.hexdigest(), loss_chars, under_loss.hexdigest(), chars)
            return pa.RecordBatch.from_pylist([dict(zip(names, values))], schema=kinds)

        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = pa.schema([(n, pa.string() if "sha" in n else pa.int64()) for n in names])
        now, started = None, False
        for batch in batches:
            for conv, text, starts, ends, loss in zip(*(c.to_pylist() for c in batch.columns)):
                if not started or conv != now:
                    if started:
                        yield row()
                    now, started, turns, chars, loss_chars = conv, True, 0, 0, 0
                    all_turns, under_loss = hashlib.sha256(), hashlib.sha256()
                for role, body in TURN.findall(text):
                    all_turns.update(f"{unescape(role)}\n{unescape(body)}\n".encode())
                    turns += 1
                for part in masked_texts(text, starts, ends, loss):
                    under_loss.update(part.encode())
                    loss_chars += len(part)
                chars += len(text)
        if started:
            yield row()

    return parts.select("conv_id", "text", "starts", "ends", "loss").mapInArrow(
        digest,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
