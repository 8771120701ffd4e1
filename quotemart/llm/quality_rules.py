"""Rule-based quality filter: a threshold table compiled into one projection.

``text_measures`` adds the counts a rule may read; ``apply_rules`` turns a table
of ``Rule`` rows into one boolean column per rule and an overall verdict. All of
it is built from Spark SQL functions, so a document is judged where it lies: no
shuffle, no user function, no state shared between rows.

Defined results: a null text has no words and counts as empty; an empty text
fails the minimum length; repeated rows are judged alike; other columns pass
through, and a column of the input that has the name of a measure is replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemart.llm.text import bound

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "[#*$%&|<>]"

# The most frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "was", "for", "it", "with", "on", "are", "this", "by", "from",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "en", "que", "qui", "dans", "pour", "par", "est", "au", "avec",
    "der", "die", "das", "und", "ist", "den", "von", "zu", "mit", "sich", "dem", "nicht", "ein", "eine", "im", "für", "auf",
    "el", "los", "las", "y", "se", "del", "es", "una", "por", "con", "para", "su",
)


@dataclass(frozen=True)
class Rule:
    """A document fails the rule when ``part / whole`` leaves ``[low, high]``.

    ``whole=None`` compares ``part`` itself. A ratio over zero passes: the
    length rules decide on texts without words or lines.
    """

    name: str
    part: str
    whole: str | None = None
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("too_short", "n_words", low=50),
    Rule("repeated_words", "n_repeat_words", "n_words", high=0.5),
    Rule("word_length", "word_chars", "n_words", low=2, high=15),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("stop_words", "n_stop_words", "n_words", low=0.02),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.3),
)


def _repeat_words(hashes: Column) -> Column:
    """Words covered by three-word windows that occur twice or more, given each window's hash.

    A sort of the plain hashes finds the repeated ones. Only windows that may be
    among them (a 64-bit mask of their last bits tells) are then sorted with their
    places; each repeated window adds the words that the one before does not cover.
    """
    bit = lambda h: F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(63).cast("int"))

    def mask(ordered: Column) -> Column:
        repeated = F.filter(ordered, lambda h, k: h == F.get(ordered, k + 1))
        return F.aggregate(repeated, F.lit(0).cast("long"), lambda m, h: m.bitwiseOR(bit(h)))

    def starts(rows: Column) -> Column:
        same = lambda x, k, step: F.coalesce(F.get(rows, k + step)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(rows, lambda x, k: same(x, k, -1) | same(x, k, 1)), lambda x: x["i"]))

    def add(state: Column, i: Column) -> Column:
        return F.struct((state["n"] + F.least(F.lit(3), i - state["last"])).alias("n"), i.alias("last"))

    def covered(m: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.when(m.bitwiseAND(bit(h)) != 0, F.struct(h.alias("h"), i.alias("i"))))
        found = bound(F.sort_array(F.array_compact(placed)), starts)
        total = F.aggregate(found, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), add, lambda s: s["n"])
        return F.when(m == 0, F.lit(0)).otherwise(total)

    return bound(bound(F.sort_array(hashes), mask), covered).cast("long")


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words and n_stop_words."""
    body = F.coalesce(F.col(text), F.lit(""))
    # Words are hashed once, windows from their words' hashes; the last two words begin no window.
    windows = F.transform(
        F.slice("_hashes", 1, F.greatest(F.size("_hashes") - 2, F.lit(0))),
        lambda h, i: F.xxhash64(h, F.get("_hashes", i + 1), F.get("_hashes", i + 2)),
    )
    return (
        docs.withColumns(
            {
                "_words": F.array_remove(F.split(F.regexp_replace(body, r"[\x09-\x0D]", " "), " "), ""),
                "_lines": F.filter(F.split(body, "\n"), lambda line: line.rlike(f"[^{SPACE}]")),
                "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("long"),
            }
        )
        .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
        .withColumn("_windows", windows)
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": _repeat_words(F.col("_windows")),
                "n_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long"),
            }
        )
        .drop("_words", "_lines", "_hashes", "_windows")
    )


def compile_rule(rule: Rule) -> Column:
    """True where a document fails the rule. Bounds are compared without dividing, so ratios are exact."""
    part, whole = F.col(rule.part), F.col(rule.whole) if rule.whole else F.lit(1)
    fails = F.lit(False)
    if rule.low is not None:
        fails = fails | (part < F.lit(rule.low) * whole)
    if rule.high is not None:
        fails = fails | (part > F.lit(rule.high) * whole)
    return fails


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """``docs`` with the measures, ``failed`` (names of the rules it fails, in table order) and ``kept``."""
    names = F.array(*[F.when(compile_rule(r), F.lit(r.name)) for r in rules]) if rules else F.array().cast("array<string>")
    return text_measures(docs, text).withColumn("failed", F.array_compact(names)).withColumn("kept", F.size("failed") == 0)
