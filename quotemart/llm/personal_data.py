"""Personal data in texts, also where it is disguised, with places in the original.

Identifiers are found in the text as it is, and again in a normalised copy: small
transducers replace look-alike characters, spelled digits and written-out "at"
and "dot", and keep for every character of the copy the source characters that
it stands for. What is found there is mapped back to the source.

Defined results: null and empty texts have no spans, and masking leaves them as
they are; repeated rows get equal spans; a disguised identifier is added only
where no plain one of its kind overlaps it. The time grows with a text's length,
however much white space or however many identifiers it has.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.session import ship_package

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Letters of other scripts that look like Latin ones.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁһԛԝАВЕКМНОРСТХοΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdhqwABEKMHOPCTXoABEZHIKMNOPTYX"))
# Full-width forms stand at a fixed distance from ASCII; Arabic-Indic digits follow their zero.
LOOK_ALIKES |= {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}
LOOK_ALIKES |= {chr(zero + d): str(d) for zero in (0x660, 0x6F0, 0x966) for d in range(10)}
LOOK_ALIKE = re.compile(f"[{re.escape(''.join(LOOK_ALIKES))}]")
TO_LATIN = str.maketrans(LOOK_ALIKES)

# Behind these words "dot" is a noun; between other words it may part the labels of a domain.
NO_NOUN = "".join(rf"(?<!\b{w})" for w in ("a", "the", "this", "that", "each", "every", "polka"))
DOT = rf"(?:\s*[\[({{<]\s*(?:dot|\.)\s*[\])}}>]\s*|{NO_NOUN}\sdot\s)"
LABEL = "[A-Za-z0-9-]+"
DIGITS = {w: str(d) for d, w in enumerate("zero one two three four five six seven eight nine".split())}
DIGIT = rf"\b(?:{'|'.join(DIGITS)})\b"
NUMBER = rf"(?:{DIGIT}|[0-9]+)"
BETWEEN = rf"(?:[\x20,()-]{{1,3}}|\.|{DOT})"
PLUS = r"\bplus[\x20,-]+"
# Numerals and spelled digits side by side, and a quick test whether a text has such a run with a word in it.
NUMBERS = re.compile(rf"{PLUS}{NUMBER}(?:{BETWEEN}{NUMBER})*|{NUMBER}(?:{BETWEEN}{NUMBER})+", re.I)
SPELLED = re.compile(rf"{PLUS}{NUMBER}|{DIGIT}{BETWEEN}{NUMBER}|[0-9]{BETWEEN}{DIGIT}", re.I)
# A plus sign stands right before its number, and spelled digits right before each other.
SPELLED_SIGN = re.compile(rf"{PLUS}|{DIGIT}(?:[\x20,-]{{1,2}}(?={DIGIT}))?", re.I)
DIGITS["plus"] = "+"
# A plain "at" is a word of ordinary text, also before a domain: it counts where the address is disguised elsewhere too.
WRITTEN_OUT = re.compile(
    r"[\[({<]\s*(?P<sign>at|dot|@|\.)\s*[\])}>]\s*"
    rf"|(?<=[A-Za-z0-9])\s(?P<at>at)\s(?!{NUMBER}{DOT}{NUMBER})(?={LABEL}(?:\.{LABEL})*{DOT}(?:{LABEL}(?:\.|{DOT}))*[A-Za-z][A-Za-z0-9-]+)"
    rf"|(?<=[A-Za-z0-9])\s(?P<maybe_at>at)\s(?={LABEL}\.{LABEL})"
    rf"|(?<=[A-Za-z0-9]){NO_NOUN}\s(?P<dot>dot)\s(?=[A-Za-z0-9])",
    re.I,
)
NAME_END = re.compile(r"[A-Za-z0-9._%+-]+")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def find_plain(text: str) -> list[Span]:
    """Identifiers as they are usually written, by kind, then start."""
    found: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        # An address is the run of allowed characters before an "@" and the domain behind it.
        start = at
        while start > end and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0]) if m.end() - m.start() >= 16 else ""
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def written_out_signs(latin: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and sign of each written-out "at" and "dot", with the white space around a bracketed one."""
    name = None  # where the part behind the last dot starts
    end = 0
    for m in WRITTEN_OUT.finditer(latin):
        start, free = m.start(), end
        while m["sign"] and start > free and latin[start - 1].isspace():
            start -= 1
        end = m.end()
        if m["maybe_at"] and not (name is not None and NAME_END.fullmatch(latin, name, m.start())):
            continue
        sign = "@" if (m["sign"] or m["at"] or m["maybe_at"] or m["dot"]).lower() in ("at", "@") else "."
        name = m.end() if sign == "." else None
        yield start, end, sign


def normalise(text: str, numbers: bool = True) -> tuple[str, list[int], list[int]]:
    """The text without disguises (spelled digits only with ``numbers``), and for each of its characters the start and end of its source."""
    latin = text.translate(TO_LATIN)
    edits = [*written_out_signs(latin)]
    for run in NUMBERS.finditer(latin) if numbers else ():
        edits += [(run.start() + m.start(), run.start() + m.end(), DIGITS[m[0].lower().rstrip(" ,-")]) for m in SPELLED_SIGN.finditer(run[0])]
    out, starts, ends, at = [], [], [], 0
    for start, end, sign in sorted(edits):
        if start < at:
            continue
        out += latin[at:start], sign
        starts += [*range(at, start), start]
        ends += [*range(at + 1, start + 1), end]
        at = end
    out.append(latin[at:])
    return "".join(out), starts + [*range(at, len(latin))], ends + [*range(at + 1, len(latin) + 1)]


def find_disguised(text: str) -> Iterator[list[Span]]:
    """Identifiers of the normalised text, in places of the original: with spelled digits as words, then as digits."""
    look_alikes = not text.isascii() and LOOK_ALIKE.search(text)
    signs = look_alikes or WRITTEN_OUT.search(text)
    spelled = SPELLED.search(text.translate(TO_LATIN) if look_alikes else text)
    for numbers in [False] * bool(signs) + [True] * bool(spelled):
        plain, starts, ends = normalise(text, numbers)
        yield [(kind, starts[i], ends[j - 1]) for kind, i, j in find_plain(plain)]


def beside(spans: list[Span], found: list[Span]) -> list[Span]:
    """The spans that overlap none of their kind among ``found``, which do not overlap each other."""
    taken = {kind: sorted((s[1], s[2]) for s in found if s[0] == kind) for kind in KINDS}

    def free(span: Span) -> bool:
        kind, start, end = span
        before = bisect_left(taken[kind], (end,)) - 1
        return before < 0 or taken[kind][before][1] <= start

    return [s for s in spans if free(s)]


def find_all(text: str | None) -> tuple[list[Span], list[Span]]:
    """Plain spans, and all spans, both by kind, then start."""
    plain = find_plain(text or "")
    found = list(plain)
    for spans in find_disguised(text or ""):
        found += beside(spans, found)
    order = lambda s: (KINDS.index(s[0]), s[1])
    return sorted(plain, key=order), sorted(found, key=order)


def mask(text: str | None) -> str | None:
    """The text with every span replaced by its kind, such as ``[EMAIL]``; of overlapping spans the first one names it."""
    spans = sorted(find_all(text)[1], key=lambda s: (s[1], -s[2]))
    if not spans:
        return text
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += text[at:start], f"[{kind.upper()}]"
        at = max(at, end)
    return "".join(out) + text[at:]


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with plain_spans and all_spans: arrays of (kind, start, end), end exclusive, in characters."""
    ship_package(docs.sparkSession)
    names = ["plain_spans", "all_spans"]

    @F.arrow_udf("struct<{0}:{2},{1}:{2}>".format(*names, "array<struct<kind:string,start:int,end:int>>"))
    def find(texts: pa.Array) -> pa.Array:
        found = [[[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in find_all(t.as_py())] for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[i] for f in found], SPANS) for i in range(2)], names)

    docs = docs.drop(*names)
    return docs.withColumn("_found", find(text)).select(*docs.columns, "_found.*")


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in the text column masked; the other columns stay, in their order."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        return pa.array([mask(t.as_py()) for t in texts], pa.string())

    return docs.withColumn(text, masked(text))
