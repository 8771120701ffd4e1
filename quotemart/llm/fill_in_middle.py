"""Fill-in-the-middle: move a document's middle to its end, so that a model learns to write it.

A document becomes a short table of pieces. Each piece names a buffer (the text or
the sentinels), a start and a length in code points; no text is copied. Cutting
splits the one piece of a text in three, an arrangement puts them in another order
with a sentinel before each, and the inverse order restores the text. Text is copied
only when a table is written out; a digest needs no copy, as it reads piece by piece.

A text is cut between units: a word with the white space before it, or white space at
the end. Forms are ``plain`` (as it was), ``psm`` (prefix, suffix, middle) and ``spm``
(suffix, prefix, middle).

Defined results: null and empty texts are plain and have no units; a text that
contains a sentinel stays plain, so that the output can always be restored; a null id
draws like an empty one; rows with equal ids are cut by the same numbers; columns named
like the results are replaced. Texts of any length are cut and restored whole.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quotemart.llm.text import seeded_numbers
from quotemart.session import ship_package

SENTINELS = {"prefix": "<P>", "suffix": "<S>", "middle": "<M>"}
SENTINEL_BUFFER = "".join(SENTINELS.values())
# The parts of a text in the order that each form writes them.
ARRANGEMENTS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
READING_ORDER = ("prefix", "middle", "suffix")
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
PIECES = "array<struct<buffer: string, start: int, length: int>>"
PLAN = f"struct<units: long, form: string, prefix_chars: long, middle_chars: long, pieces: {PIECES}>"

Piece = tuple[str, int, int]


def sentinel(part: str) -> Piece:
    return "sentinels", SENTINEL_BUFFER.index(SENTINELS[part]), len(SENTINELS[part])


def cut(piece: Piece, at: list[int]) -> list[Piece]:
    """Split a piece at rising places within it."""
    buffer, start, length = piece
    borders = [0, *at, length]
    return [(buffer, start + a, b - a) for a, b in zip(borders, borders[1:])]


def arrange(parts: dict[str, Piece], form: str) -> list[Piece]:
    """The parts in the order of a form, each behind its sentinel."""
    return [piece for part in ARRANGEMENTS[form] for piece in (sentinel(part), parts[part])]


def read(pieces: list[Piece], buffers: dict[str, str]):
    """The text of each piece in turn."""
    return (buffers[buffer][start : start + length] for buffer, start, length in pieces)


def restored_pieces(output: str, form: str) -> list[Piece]:
    """The pieces of an arranged text that give the document back, without the sentinels."""
    if form not in ARRANGEMENTS:
        return [("output", 0, len(output))]
    order = ARRANGEMENTS[form]
    marks = [0]
    for part in order[1:]:
        marks.append(output.index(SENTINELS[part], marks[-1] + 1))
    parts = dict(zip(order, cut(("output", 0, len(output)), marks[1:])))
    inner = {part: (buffer, start + len(SENTINELS[part]), length - len(SENTINELS[part])) for part, (buffer, start, length) in parts.items()}
    return [inner[part] for part in READING_ORDER]


def plan_text(text: str, draws: tuple[int, int, int, int], cut_percent: int, spm_percent: int) -> dict:
    """How to arrange one text: its units, form and pieces."""
    ends = [0, *(m.end() for m in UNIT.finditer(text))]
    whole = ("text", 0, len(text))
    plan = {"units": len(ends) - 1, "form": "plain", "prefix_chars": None, "middle_chars": None, "pieces": [whole]}
    if text and draws[2] % 100 < cut_percent and not any(s in text for s in SENTINELS.values()):
        first, second = sorted(ends[draw % len(ends)] for draw in draws[:2])
        plan["form"] = "spm" if draws[3] % 100 < spm_percent else "psm"
        plan["pieces"] = arrange(dict(zip(READING_ORDER, cut(whole, [first, second]))), plan["form"])
        plan["prefix_chars"], plan["middle_chars"] = first, second - first
    plan["pieces"] = [dict(zip(("buffer", "start", "length"), p)) for p in plan["pieces"]]
    return plan


def _tuples(pieces: list[dict]) -> list[Piece]:
    return [(p["buffer"], p["start"], p["length"]) for p in pieces]


def _buffers(text: str | None) -> dict[str, str]:
    return {"text": text or "", "sentinels": SENTINEL_BUFFER}


@F.arrow_udf(StringType())
def write_out(text: pa.Array, pieces: pa.Array) -> pa.Array:
    """The arranged text of a piece table."""
    return pa.array(["".join(read(_tuples(p.as_py()), _buffers(t.as_py()))) for t, p in zip(text, pieces)], pa.string())


@F.arrow_udf(StringType())
def digest(text: pa.Array, pieces: pa.Array) -> pa.Array:
    """SHA-256 of the arranged text, piece by piece."""

    def of(text: str | None, pieces: list[dict]) -> str:
        sha = hashlib.sha256()
        for part in read(_tuples(pieces), _buffers(text)):
            sha.update(part.encode())
        return sha.hexdigest()

    return pa.array([of(t.as_py(), p.as_py()) for t, p in zip(text, pieces)], pa.string())


@F.arrow_udf(StringType())
def restore(output: pa.Array, form: pa.Array) -> pa.Array:
    """The document behind an arranged text; needs only the text and its form."""

    def of(output: str | None, form: str) -> str:
        return "".join(read(restored_pieces(output or "", form), {"output": output or ""}))

    return pa.array([of(o.as_py(), f.as_py()) for o, f in zip(output, form)], pa.string())


def plan_arrangements(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", cut_percent: int = 50, spm_percent: int = 80, seed: int = 42
) -> DataFrame:
    """``docs`` with units, form, prefix_chars, middle_chars (null if plain) and pieces."""
    ship_package(docs.sparkSession)

    @F.arrow_udf(PLAN)
    def plan(text: pa.Array, draws: pa.Array) -> pa.Array:
        plans = [plan_text(t.as_py() or "", d.as_py(), cut_percent, spm_percent) for t, d in zip(text, draws)]
        piece = pa.struct([("buffer", pa.string()), ("start", pa.int32()), ("length", pa.int32())])
        counts = [(name, pa.int64()) for name in ("prefix_chars", "middle_chars")]
        return pa.array(plans, pa.struct([("units", pa.int64()), ("form", pa.string()), *counts, ("pieces", pa.list_(piece))]))

    columns = ["units", "form", "prefix_chars", "middle_chars", "pieces"]
    docs = docs.drop(*columns)
    draws = F.array(*seeded_numbers(seed, F.col(doc_id))[:4])
    return docs.withColumn("_plan", plan(F.col(text), draws)).select(*docs.columns, *[F.col(f"_plan.{c}") for c in columns])


def arranged(text: Column | str = "text") -> Column:
    """The training text of a row from ``plan_arrangements``."""
    return write_out(text, "pieces")
