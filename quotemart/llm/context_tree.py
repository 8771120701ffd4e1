"""Language model by context-tree weighting over bytes.

A byte is eight binary decisions, each with a context tree of its own over the
bytes before. Every node of a tree, from no context to the full depth, holds a
Krichevsky-Trofimov estimate of its zeros and ones, and weights "stop here"
against "look further back" by how well either coded the training texts. A text's
code length is the sum over its bytes and one end mark.

The model grows with the corpus and is never sent out whole. Documents are
dealt into blocks of bounded size; a block asks once for each distinct byte string
in it, gets the answers back through a join, and scores its documents with them.
Word counts for the plain word model travel the same way.

Both models read A to Z as lower case, so "The" and "the" are one word.

Defined results: null texts count as empty, and an empty text is its end mark;
contexts never seen in training leave the decision to the longest one seen;
without training texts every bit costs one bit; repeated rows get equal scores.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.session import ship_package, stored

DEPTH = 4
# Bytes of text that one task holds at a time.
BLOCK_BYTES = 32 << 20
# Contexts of so many bytes are solved together; the levels above them are small enough for the driver.
SPLIT = 2
END = 0xFF  # in no UTF-8 text
STRINGS, WORDS = 0, 1


def log_gamma(x: np.ndarray) -> np.ndarray:
    """ln Gamma for x >= 0.5, by Stirling's series eight steps further on."""
    shift = sum(np.log(x + k) for k in range(8))
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift


def kt_evidence(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """ln of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


class Level:
    """Nodes of one depth: sorted keys (context bytes, then the byte's bits so far), counts, and evidence below."""

    def __init__(self, keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None):
        order = np.argsort(keys)
        keys = keys[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        total = lambda x: np.add.reduceat(x[order], starts) if len(starts) else x[:0]
        self.keys, self.zeros, self.ones = keys[starts], total(zeros), total(ones)
        own = kt_evidence(self.zeros, self.ones)
        # The deepest nodes have nothing below; all others weigh both ways by one half.
        self.evidence = own if below is None else np.log(0.5) + np.logaddexp(own, total(below))
        self.stop = np.ones(len(own)) if below is None else np.exp(np.log(0.5) + own - self.evidence)

    def above(self, depth: int) -> Level:
        """The level at ``depth``, one less than this one: the oldest context byte goes."""
        return Level(self.keys & np.int64((1 << 8 * (depth + 1)) - 1), self.zeros, self.ones, self.evidence)

    def mix(self, keys: np.ndarray, bits: np.ndarray, deeper: np.ndarray) -> np.ndarray:
        """Probability of each bit at these nodes, given the deeper level's (NaN where it has no node)."""
        if not len(self.keys):
            return np.full(len(keys), np.nan)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        own = (np.where(bits, self.ones[at], self.zeros[at]) + 0.5) / (self.zeros[at] + self.ones[at] + 1.0)
        mixed = np.where(np.isnan(deeper), own, self.stop[at] * own + (1 - self.stop[at]) * deeper)
        return np.where(self.keys[at] == keys, mixed, np.nan)


def decisions(strings: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of the last byte's bits the node key at full depth, and the bit."""
    context, byte = strings >> 8 << 8, strings & 255
    for i in range(8):
        yield context | (1 << i) | (byte >> (8 - i)), (byte >> (7 - i)) & 1


def solve(strings: np.ndarray, counts: np.ndarray, depth: int, top: int) -> dict[int, Level]:
    """Levels from ``depth`` up to ``top`` for distinct strings of ``depth`` + 1 bytes."""
    seen = counts > 0
    strings, counts = strings[seen], counts[seen].astype(float)
    nodes = [(key, counts * (1 - bit), counts * bit) for key, bit in decisions(strings)]
    levels = {depth: Level(*(np.concatenate(x) for x in zip(*nodes)), None)}
    for d in range(depth - 1, top - 1, -1):
        levels[d] = levels[d + 1].above(d)
    return levels


def predict(strings: np.ndarray, levels: dict[int, Level]) -> np.ndarray:
    """log10 probability of each string's last byte after the bytes before it."""
    total = np.zeros(len(strings))
    for key, bit in decisions(strings):
        p = np.full(len(strings), np.nan)
        for d in sorted(levels, reverse=True):
            p = levels[d].mix(key & np.int64((1 << 8 * (d + 1)) - 1), bit, p)
        total += np.log10(np.where(np.isnan(p), 0.5, p))
    return total


def framed(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts with the ``depth`` bytes before it as one number, and where each text starts.

    Marks around the texts keep them apart; each text's first mark is its end.
    """
    gap = bytes([END]) * depth
    data = np.frombuffer(gap + b"".join(t + gap for t in texts), np.uint8)
    strings = np.zeros(len(data) - depth, np.int64)
    for i in range(depth + 1):
        strings <<= 8
        strings |= data[i : len(data) - depth + i]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    return strings, np.cumsum(sizes + depth) - sizes - depth


def scored_places(starts: np.ndarray, sizes: np.ndarray, total: int) -> np.ndarray:
    """True for the bytes of the texts and their ends, false for the further marks."""
    edges = np.zeros(total + 1, np.int8)
    edges[starts] += 1
    edges[starts + sizes + 1] -= 1
    return np.cumsum(edges[:-1], dtype=np.int8) > 0


def word_name(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) - (1 << 63)


def _pieces(texts: list[bytes], most: int = 1 << 20) -> Iterator[list[bytes]]:
    """Texts in lists of about ``most`` bytes, which keeps the arrays over them small."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held


def _bytes(texts: pd.Series) -> list[bytes]:
    """The texts in UTF-8 with A to Z in lower case; all other characters stay as they are."""
    return [(t or "").encode().lower() for t in texts]


def count_requests(block: pd.DataFrame, depth: int) -> pd.DataFrame:
    """Distinct byte strings and words of a block, with their counts in its training texts (0: only asked for)."""
    texts, learn = _bytes(block["text"]), block["learn"].to_numpy(bool)
    found: dict[bool, list] = {True: [], False: []}
    for flag in (True, False):
        for piece in _pieces([t for t, x in zip(texts, learn) if x == flag]):
            strings, starts = framed(piece, depth)
            sizes = np.fromiter(map(len, piece), np.int64, len(piece))
            found[flag].append(np.unique(strings[scored_places(starts, sizes, len(strings))], return_counts=True))
    names = np.concatenate([k for part in found.values() for k, _ in part])
    counts = np.concatenate([n if flag else np.zeros_like(n) for flag, part in found.items() for _, n in part])
    strings = pd.DataFrame({"name": names, "n": counts}).groupby("name", as_index=False).sum()
    words: Counter = Counter()
    for text, flag in zip(texts, learn):
        for word, n in Counter(text.split()).items():
            words[word] += n if flag else 0
    words[b""] += int(learn.sum())  # the end of a text is a token
    named = pd.DataFrame({"name": [word_name(w) for w in words], "n": list(words.values())}, dtype="int64")
    return pd.concat([strings.assign(kind=STRINGS), named.assign(kind=WORDS)])


def score_block(block: pd.DataFrame, answers: pd.DataFrame, depth: int, tokens: int, vocabulary: int) -> pd.DataFrame:
    """Scores of a block's documents from the answers to its requests."""
    known = answers[answers["kind"] == STRINGS].sort_values("name")
    names, costs = known["name"].to_numpy(), known["answer"].to_numpy()
    words = answers[answers["kind"] == WORDS]
    counts = dict(zip(words["name"].tolist(), words["answer"].tolist()))
    texts, scores, rows = _bytes(block["text"]), [], []
    for piece in _pieces(texts):
        strings, starts = framed(piece, depth)
        sizes = np.fromiter(map(len, piece), np.int64, len(piece))
        cost = np.zeros(len(strings) + 1)
        scored = scored_places(starts, sizes, len(strings))
        cost[:-1][scored] = costs[np.searchsorted(names, strings[scored])]
        scores.append(np.add.reduceat(cost, np.ravel(np.column_stack([starts, starts + sizes + 1])))[::2])
    floor = np.log10(tokens + 0.1 * (vocabulary + 1))
    for text in texts:
        found = np.array([counts[word_name(w)] for w in [*text.split(), b""]])
        rows.append((len(found), int((found > 0).sum()), float(np.log10(found + 0.1).sum() - len(found) * floor)))
    out = pd.DataFrame(rows, columns=["n_tokens", "n_known", "base_score"])
    return out.assign(id=block["id"].to_numpy(), learn=block["learn"].to_numpy(), score=np.concatenate(scores))


def score_texts(docs: DataFrame, learn, doc_id: str = "doc_id", text: str = "text", depth: int = DEPTH, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: doc_id, learn, n_tokens, n_known, train_tokens, base_score and score (both log10).

    The model learns from the rows where the column ``learn`` is true.
    """
    spark = docs.sparkSession
    ship_package(spark)
    id_type = docs.schema[doc_id].dataType
    # Ids go through Python as text, which holds every number exactly, also beside nulls.
    docs = docs.select(F.col(doc_id).cast("string").alias("id"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(size // block_bytes + 1)).cast("int")
    docs = docs.withColumn("block", block)

    def ask(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        return count_requests(part, depth).assign(block=key[0])

    requests = stored(docs.groupBy("block").applyInPandas(ask, "name long, n long, kind int, block int"), "requests")
    totals = stored(requests.groupBy("kind", "name").agg(F.sum("n").alias("n")), "counts")
    words = totals.where(F.col("kind") == WORDS)
    tokens, vocabulary = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    context = F.shiftright("name", 8).bitwiseAND((1 << 8 * SPLIT) - 1)
    strings = totals.where(F.col("kind") == STRINGS).withColumn("context", context)

    def top_nodes(part: pd.DataFrame) -> pd.DataFrame:
        top = solve(part["name"].to_numpy(), part["n"].to_numpy(), depth, SPLIT)[SPLIT]
        return pd.DataFrame({"key": top.keys, "zeros": top.zeros, "ones": top.ones, "evidence": top.evidence})

    # At most 255 nodes for each of the 65,536 contexts of two bytes, however large the corpus.
    top = strings.groupBy("context").applyInPandas(top_nodes, "key long, zeros double, ones double, evidence double").toPandas()
    level = Level(*(top[c].to_numpy() for c in ("key", "zeros", "ones")), top["evidence"].to_numpy())
    level.evidence = top.sort_values("key")["evidence"].to_numpy()
    upper = {}
    for d in range(SPLIT - 1, -1, -1):
        upper[d] = level = level.above(d)

    def answer(part: pd.DataFrame) -> pd.DataFrame:
        levels = upper | solve(part["name"].to_numpy(), part["n"].to_numpy(), depth, SPLIT)
        return pd.DataFrame({"kind": STRINGS, "name": part["name"], "answer": predict(part["name"].to_numpy(), levels)})

    model = strings.groupBy("context").applyInPandas(answer, "kind int, name long, answer double")
    model = model.unionByName(words.select("kind", "name", F.col("n").cast("double").alias("answer")))
    answers = requests.select("block", "kind", "name").join(model, ["kind", "name"])

    def score(part: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        return score_block(part, found, depth, tokens, vocabulary)

    schema = "id string, learn boolean, n_tokens long, n_known long, base_score double, score double"
    scored = docs.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(score, schema)
    return scored.withColumn("id", F.col("id").cast(id_type)).withColumnRenamed("id", doc_id).withColumn("train_tokens", F.lit(tokens).cast("long"))
