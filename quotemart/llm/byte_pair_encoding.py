"""Byte pair encoding and decoding with a given vocabulary.

Every prefix of a piece of text has exactly one encoding, so it is enough to store the
last token of each prefix. An automaton with suffix links names, at every byte, the
tokens that end there. Of these, the last token is the one that may stand behind the
last token of the text before it: a pair of tokens is compatible if no merge across
their border comes before the merges that made them. Following the last tokens back
from the end gives the ids. The time grows with the text's length, also for a text
without a single space.

Results equal those of the vocabulary's own library, including special tokens that
occur in a text: they are cut out first and get their own id.

Defined results: null and empty texts have no ids; no ids decode to an empty text; ids
that together are no UTF-8 decode to replacement characters; an unknown id fails.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from quotemart.session import ship_package

WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Chunks of a text, which no token crosses: a word before an ASCII sign, other runs up to white space, white space.
CHUNK = re.compile(rf" ?[^\W_]++(?=[\x00-/:-@\[-`{{-\x7F]|\Z)| ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
# Pieces of a chunk, which no token crosses either: contractions, letters, numbers, other signs.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+")
# Results that a task remembers, of each kind, and the longest text among them.
KEPT = 400_000
KEPT_CHARS = 40
# Rows whose results a task holds at once.
ROWS_AT_ONCE = 500


class Remembered(dict):
    """A function's results by argument, worked out when first asked for and all forgotten when there are too many."""

    def __init__(self, function):
        super().__init__()
        self.function = function

    def __missing__(self, argument):
        result = self.function(argument)
        if len(argument) <= KEPT_CHARS:
            if len(self) >= KEPT:
                self.clear()
            self[argument] = result
        return result


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file.

    Visible Latin-1 characters stand for themselves; the other bytes get the characters from 256 on, in order.
    """
    visible = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@functools.lru_cache(maxsize=4)
def token_bytes(text: str) -> dict[int, bytes]:
    """The bytes of every token, special ones included, from the vocabulary as JSON."""
    spec, byte_of = json.loads(text), byte_characters()
    plain = {i: bytes(byte_of[c] for c in token) for token, i in spec["model"]["vocab"].items()}
    return plain | {t["id"]: t["content"].encode() for t in spec["added_tokens"]}


def decode(ids: list[int], bytes_of: dict[int, bytes]) -> str:
    return b"".join(map(bytes_of.__getitem__, ids)).decode("utf-8", "replace")


def packed(ids: Iterable[int]) -> bytes:
    return array("i", ids).tobytes()


class TokenEnds:
    """An automaton that reads a text and names, at every character, the tokens that end there.

    Its state is the longest end of the text so far that begins a token.
    """

    def __init__(self, tokens: dict[str, int]):
        self.tokens = tokens
        self.beginnings = {token[:n] for token in tokens for n in range(len(token) + 1)}
        # What a state stands for is kept once, however many ways lead to it.
        self.reached: dict[str, tuple[str, list[tuple[int, int]]]] = {}

    def step(self, text: str) -> tuple[str, list[tuple[int, int]]]:
        """From a state and the next character, joined, to the next state and the tokens that end with it, longest first, with their lengths."""
        state = next(text[i:] for i in range(len(text) + 1) if text[i:] in self.beginnings)
        if state not in self.reached:
            self.reached[state] = state, [(self.tokens[state[i:]], len(state) - i) for i in range(len(state)) if state[i:] in self.tokens]
        return self.reached[state]


class Vocabulary:
    """Encoder of one vocabulary."""

    def __init__(self, text: str):
        """``text``: the vocabulary as JSON, with byte-level pieces and no normalisation."""
        spec = json.loads(text)
        splitter = spec["pre_tokenizer"] or {}
        if spec["normalizer"] or splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"] or not splitter["use_regex"]:
            raise ValueError("only byte-level vocabularies without normalisation and prefix space can be used")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            raise ValueError("special tokens that take in their surroundings cannot be used")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = sorted(map(re.escape, self.special), key=len, reverse=True)
        self.special_pattern = re.compile(f"({'|'.join(names)})") if names else None

        bytes_of = token_bytes(text)
        ids, merges = spec["model"]["vocab"], spec["model"]["merges"]
        # The merge that made each token, as its parts and its rank; single bytes have none.
        self.merge_of = {}
        self.parts, self.rank = [None] * (max(ids.values()) + 1), [-1] * (max(ids.values()) + 1)
        for rank, merge in enumerate(merges):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            token = ids[left + right]
            if self.parts[token]:
                raise ValueError(f"token {token} has two merges")
            self.merge_of[ids[left], ids[right]] = rank
            self.parts[token], self.rank[token] = (ids[left], ids[right]), rank
        # A token whose own parts would have merged otherwise never occurs.
        usable = (t for t in ids.values() if self.parts[t] is None or self.compatible(*self.parts[t], self.rank[t]))
        self.steps = Remembered(TokenEnds({bytes_of[t].decode("latin-1"): t for t in usable}).step)
        self.apart = Remembered(lambda pair: self.compatible(*pair))
        self.chunks = Remembered(self.encode_chunk)
        self.known_characters = set()
        self.library_splitter = ByteLevel(add_prefix_space=False)

    def compatible(self, left: int, right: int, until: float = float("inf")) -> bool:
        """Whether two tokens stay apart when merges are made in order of rank, up to rank ``until``.

        The merges are undone from the last one on. What then meets at the border existed side
        by side until the merge undone last, so it must not have an earlier merge of its own.
        Equal ranks go to the merge further left.
        """
        while True:
            across = self.merge_of.get((left, right))
            if across is not None and across < until:
                return False
            rank_left, rank_right = self.rank[left], self.rank[right]
            if rank_left < 0 and rank_right < 0:
                return True
            if rank_left > rank_right:
                left, until = self.parts[left][1], rank_left
            else:
                right, until = self.parts[right][0], rank_right + 1

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one piece, from the last token of each of its prefixes."""
        last, start, state = [-1], [0], ""
        steps, apart = self.steps, self.apart
        for end, byte in enumerate(piece.encode().decode("latin-1"), 1):
            state, ending = steps[state + byte]
            for token, length in ending:
                before = end - length
                # One of the tokens is right, so a single byte, the last of them, needs no test.
                if length == 1 or before == 0 or apart[last[before], token]:
                    last.append(token)
                    start.append(before)
                    break
        ids, at = [], len(last) - 1
        while at:
            ids.append(last[at])
            at = start[at]
        return ids[::-1]

    def pieces(self, chunk: str) -> list[str]:
        """The chunk cut as the library does it.

        The two know letters of different Unicode versions. A chunk with a character that is
        newer than Python's own, older tables is cut by the library's splitter.
        """
        unknown = set(chunk) - self.known_characters
        self.known_characters |= {c for c in unknown if unicodedata.category(c) != "Cn"}
        if unknown <= self.known_characters:
            return PIECE.findall(chunk)
        return [chunk[start:end] for _, (start, end) in self.library_splitter.pre_tokenize_str(chunk)]

    def encode_chunk(self, chunk: str) -> bytes:
        return packed(i for piece in self.pieces(chunk) for i in self.encode_piece(piece))

    def encode(self, text: str) -> array:
        """Ids of a text."""
        return array("i", self.encode_packed(text))

    def encode_packed(self, text: str) -> bytes:
        """Ids of a text, four bytes each: chunks between special tokens, and those tokens, in turn."""
        if not self.special_pattern:
            return b"".join(map(self.chunks.__getitem__, CHUNK.findall(text)))
        parts = self.special_pattern.split(text)
        for i, part in enumerate(parts):
            parts[i] = packed([self.special[part]]) if i % 2 else b"".join(map(self.chunks.__getitem__, CHUNK.findall(part)))
        return b"".join(parts)


@functools.lru_cache(maxsize=4)
def vocabulary(text: str) -> Vocabulary:
    """The vocabulary of a file's text; Python workers serve many tasks and keep what they have built."""
    return Vocabulary(text)


def _slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Batches a few rows at a time, so that results are passed on before they take much memory."""
    return (batch.slice(at, ROWS_AT_ONCE) for batch in batches for at in range(0, len(batch), ROWS_AT_ONCE))


class Tokenizer:
    """Column functions for one vocabulary file.

    The driver reads the file (a few MB) and broadcasts it, so executors need no access to it.
    """

    def __init__(self, spark: SparkSession, path: str):
        ship_package(spark)
        with open(path, encoding="utf-8") as file:
            self.file = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column | str) -> Column:
        """Token ids of a text."""
        file = self.file

        @F.arrow_udf("array<int>")
        def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            words = vocabulary(file.value)
            for texts in _slices(batches):
                ids = [words.encode_packed(text.as_py() or "") for text in texts]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

        return ids_of(text)

    def decode(self, ids: Column | str) -> Column:
        """The text behind token ids, special tokens included."""
        file = self.file

        @F.arrow_udf("string")
        def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bytes_of = token_bytes(file.value)
            for rows in _slices(batches):
                ids, ends = rows.flatten().to_numpy(), np.cumsum(rows.value_lengths().fill_null(0)).tolist()
                yield pa.array([decode(ids[a:b].tolist(), bytes_of) for a, b in zip([0, *ends], ends)], pa.string())

        return text_of(ids)
