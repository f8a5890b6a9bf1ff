"""Encode and decode text with the pieces of a public SentencePiece vocabulary.

Text is cut into marked words (a run of word marks ``▁`` and what follows it), and these where
letters meet characters that no piece joins with letters. The distinct words of a chunk are
sorted and walked like a trie, depth first: a prefix that two words share keeps its forward
states, so each new character is scored once per distinct prefix.

The vocabulary file is a merge (BPE) vocabulary, whose encoding is not the path of largest
score sum. The forward state of a prefix is therefore its last piece, which is unique: a
piece may follow another only if merging the two texts by piece score gives the same two
pieces back. This is the Viterbi recursion with that test in place of the score sum, and it
gives the library's own ids.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import chunks

MARK = "▁"
# Distinct words, and pairs of pieces, whose answers a Python worker keeps at a time.
MEMO_SIZE = 400_000
# Characters of text encoded at a time.
CHUNK_CHARS = 1_000_000


def default_model_path() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_vocabulary(model_path: str) -> tuple[dict[str, int], dict[str, float], list[int]]:
    """Piece text to id, piece text to score, and the id of each of the 256 bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces, scores, byte_ids = {}, {}, [0] * 256
    for i in range(model.get_piece_size()):
        text = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(text[3:5], 16)] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            pieces[text], scores[text] = i, model.get_score(i)
    return pieces, scores, byte_ids


def joined_characters(pieces: Iterable[str]) -> set[str]:
    """The largest set of characters that pieces join with each other and with no others.

    These are letters in practice. No piece reaches across the edge of the set, so text may be
    cut there without a change to its pieces.
    """
    beside: dict[str, set[str]] = defaultdict(set)
    for piece in pieces:
        body = piece.lstrip(MARK)
        for a, b in zip(body, body[1:]):
            beside[a].add(b)
            beside[b].add(a)
    largest: set[str] = set()
    while beside:
        found, new = set(), {next(iter(beside))}
        while new:
            found |= new
            new = set().union(*(beside.pop(c) for c in new)) - found
        largest = max(largest, found, key=len)
    return largest


class WordEncoder:
    """Ids of marked words; forward states are shared by words with a common prefix."""

    def __init__(self, pieces: dict[str, int], scores: dict[str, float], byte_ids: list[int]):
        self.pieces, self.scores, self.byte_ids = pieces, scores, byte_ids
        joined = re.escape("".join(sorted(joined_characters(pieces))))
        self.word = re.compile(f"{MARK}*(?:[{joined}]+|[^{joined}{MARK}]+)|{MARK}+")
        # Length of the longest piece that ends with the given (at most two) characters.
        self.reach: dict[str, int] = {}
        for piece in sorted(pieces, key=len):
            self.reach[piece[-2:]] = len(piece)
        self.words: dict[str, bytes] = {}  # ids as 32-bit numbers, which take little room
        self.follows: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """Merge neighbours by score, the highest first and the leftmost among equals."""
        parts, score = list(text), self.scores.get
        while len(parts) > 1:
            best, at = None, 0
            for i in range(len(parts) - 1):
                found = score(parts[i] + parts[i + 1])
                if found is not None and (best is None or found > best):
                    best, at = found, i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def may_follow(self, left: str, right: str) -> bool:
        if len(self.follows) >= MEMO_SIZE:
            self.follows.clear()
        known = self.follows[left, right] = self.merged(left + right) == [left, right]
        return known

    def learn(self, words: Iterable[str]) -> None:
        """Encode distinct words in sorted order, as a depth-first walk of their trie."""
        pieces, reach, follows = self.pieces, self.reach, self.follows
        before, last = "", [""]  # last[d]: the last piece of the first d characters
        for word in sorted(words):
            shared, size = 0, len(word)
            for x, y in zip(before, word):
                if x != y:
                    break
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, size + 1):
                found = word[end - 1]
                for start in range(max(0, end - reach.get(word[max(0, end - 2) : end], 1)), end - 1):
                    piece = word[start:end]
                    if piece in pieces:
                        pair = (last[start], piece)
                        if start == 0 or (follows[pair] if pair in follows else self.may_follow(*pair)):
                            found = piece
                            break
                last.append(found)
            before, ids, end = word, [], size
            while end:
                piece = last[end]
                if piece in pieces:
                    ids.append(pieces[piece])
                else:
                    ids.extend(self.byte_ids[b] for b in reversed(piece.encode()))
                end -= len(piece)
            ids.reverse()
            self.words[word] = array("i", ids).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; words not seen before are learnt together first."""
        cut = [self.word.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        distinct = set().union(*cut)
        if len(self.words) + len(distinct) > MEMO_SIZE:
            self.words.clear()
        self.learn(distinct - self.words.keys())
        known = self.words.__getitem__
        return [np.frombuffer(b"".join(map(known, words)), np.int32) for words in cut]


def decode(ids: Iterable[int], piece_bytes: list[bytes]) -> str:
    """Text of ids: pieces and bytes put together, without the mark in front of the text."""
    return b"".join(map(piece_bytes.__getitem__, ids)).decode(errors="replace")[1:]


def encoded(documents: DataFrame, name: str, model_path: str | None = None, text: str = "text") -> DataFrame:
    """The documents with a struct column ``name``: the ids of the text, and whether decoding
    them gives the text back.

    A null text is empty and has no ids. Decoding differs only for texts that hold the word
    mark itself, which stands for a blank.
    """
    vocabulary = read_vocabulary(model_path or default_model_path())
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("ids array<int>, lossless boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces, scores, byte_ids = shared.value
        encoder = WordEncoder(pieces, scores, byte_ids)
        piece_bytes = [b""] * (1 + max([*pieces.values(), *byte_ids]))
        for piece, i in pieces.items():
            piece_bytes[i] = piece.replace(MARK, " ").encode()
        for byte, i in enumerate(byte_ids):
            piece_bytes[i] = bytes([byte])
        for batch in batches:
            for texts in chunks(batch, CHUNK_CHARS):
                ids = encoder.encode(texts)
                same = [decode(i.tolist(), piece_bytes) == t for i, t in zip(ids, texts)]
                yield pd.DataFrame({"ids": ids, "lossless": same})

    return documents.withColumn(name, encode(F.col(text)))
