"""Finds credentials in texts: fixed patterns, and values that would be hard to guess.

Patterns catch keys of known shape. For other values that stand where a
credential would (``db_pass: ...``), the cheapest way to guess the value is
computed by dynamic programming over its characters: each segment is a known
password or word, a date, a repetition, a keyboard walk or plain brute force,
and the segmentation of least total cost counts. Only values that stay costly
are reported, so placeholders and ordinary words are left alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files
from math import log10

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.llm.tables import text_slices, texts_of

KINDS = ["assign", "access", "hex", "guess"]
PATTERN_KINDS = KINDS[:3]

ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Names that announce a credential, also as the last part of ``db_pwd`` or ``dbPassword``, and the value after them.
CONTEXT = re.compile(
    r"(?:(?<![a-z])|(?<=(?-i:[a-z]))(?=(?-i:[A-Z]))|(?=(?-i:[A-Z][a-z])))"
    r"(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|auth"
    r"|(?:api|access|private|secret|client|account)[_-]?key)[\"']?\s{0,3}(?:=>|:=|[:=])\s{0,3}[\"']?([^\s\"'<>]{8,})",
    re.ASCII | re.IGNORECASE,
)

VALUE = re.compile(r"[^\s\"'<>]+", re.ASCII)

#: Passwords and words that guessing tries first, the most common first.
COMMON = """password 123456 qwerty admin letmein welcome monkey dragon football baseball master login princess
sunshine shadow iloveyou trustno1 superman batman michael jordan hunter ranger buster soccer hockey killer george
summer winter spring autumn secret test guest root user changeme default example sample demo dummy placeholder
token key pass pwd private public access client server service account database backup prod production staging
dev development local localhost my your the and none null true false hello world love money freedom whatever
computer internet google apple windows linux oracle mysql postgres redis mongo docker""".split()
#: Words of English, German, French and Spanish, frequent ones first.
WORDS = (files("squadlake.llm") / "data" / "words.txt").read_text("utf-8").split()
RANK = {w: i + 1 for i, w in enumerate(dict.fromkeys(COMMON + WORDS))}
LONGEST = max(map(len, RANK))
#: Common stand-ins for letters.
LEET = str.maketrans("013457$@!", "oieastsai")
DATE = re.compile(r"(?:19|20)\d\d[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:0[1-9]|[12]\d|3[01])|(?:19|20)\d\d", re.ASCII)
REPEAT = re.compile(r"(.{1,16}?)\1+", re.DOTALL)
KEY_ROWS = ["`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz"]
NEXT_KEY = {(a, b) for row in KEY_ROWS for x, y in zip(row, row[1:]) for a, b in ((x, y), (y, x))}
NEXT_KEY |= {(a, b) for x, y in zip(KEY_ROWS[0][1:], KEY_ROWS[1]) for a, b in ((x, y), (y, x))}

#: log10 of the guesses for one character, by kind, and for any date.
DIGIT, LETTER, OTHER, ANY_DATE = 1.0, log10(26), log10(33), log10(365 * 120)


def _char_cost(c: str) -> float:
    return DIGIT if c.isdigit() else LETTER if c.isalpha() else OTHER


def guess_cost(value: str) -> float:
    """log10 of the guesses that the cheapest segmentation of ``value`` takes.

    Linear in the length of the value: segments that start at each character
    are few, and a run of any length is a single segment.
    """
    n = len(value)
    lower = value.lower() if len(value.lower()) == n else value
    plain = lower.translate(LEET)
    segments: dict[int, list[tuple[int, float]]] = {}

    def add(start: int, end: int, cost: float) -> None:
        segments.setdefault(end, []).append((start, cost))

    for m in DATE.finditer(value):
        add(m.start(), m.end(), ANY_DATE if len(m[0]) > 4 else log10(120))
    for m in REPEAT.finditer(lower):
        unit = sum(map(_char_cost, m[1]))
        add(m.start(), m.end(), unit + log10((m.end() - m.start()) / len(m[1])))
    walk = 0
    for i in range(1, n + 1):
        if i == n or (lower[i - 1], lower[i]) not in NEXT_KEY:
            if i - walk >= 3:
                add(walk, i, log10(47 * (i - walk)) + 0.5)
            walk = i
        for start in range(max(0, i - LONGEST), i - 1):
            rank = min(RANK.get(lower[start:i], 10**9), 10 * RANK.get(plain[start:i], 10**8))
            if rank < 10**9:
                add(start, i, log10(rank) + 0.3 * (lower[start:i] != value[start:i]))
    best = [0.0] * (n + 1)
    for i in range(1, n + 1):
        cheapest = best[i - 1] + _char_cost(value[i - 1])
        for start, cost in segments.get(i, ()):
            cheapest = min(cheapest, best[start] + cost + 0.3)
        best[i] = cheapest
    return best[n]


def _value_end(text: str, start: int) -> int:
    """End of the value at ``start``; punctuation after it belongs to it only within quotes."""
    end = VALUE.match(text, start).end()
    quoted = text[start - 1] in "\"'" and text[end : end + 1] == text[start - 1]
    return end if quoted else start + len(text[start:end].rstrip(".,;:!?)]}"))


def find_spans(text: str, min_cost: float = 12.0) -> list[tuple[str, int, int]]:
    """Secrets of a text as ``(kind, start, end)``, by start and then kind.

    Pattern spans of different kinds may overlap. A value that reaches beyond
    the pattern span in it is also reported whole, as a ``guess``.
    """
    spans = [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        spans += [("access", m.start(), m.end()) for m in ACCESS.finditer(text)]
    if ":" in text or "=" in text:
        assigned = [m for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
        spans += [("assign", m.start(), m.end()) for m in assigned]
        values = {m.start(1) for m in CONTEXT.finditer(text)} | {m.start(2) for m in assigned}
        patterns, done = list(spans), 0
        for start in sorted(values):
            if start < done:
                continue
            end = _value_end(text, start)
            if end - start < 8:
                continue
            within = [(s, e) for _, s, e in patterns if s < end and start < e]
            if not any(s <= start and end <= e for s, e in within) and (within or guess_cost(text[start:end]) >= min_cost):
                spans.append(("guess", start, end))
                done = end
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


SPANS = "array<struct<kind:string,start:int,end:int>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def find_secrets(docs: DataFrame, min_cost: float = 12.0) -> DataFrame:
    """Secrets in every text of ``docs(doc_id, text)``: ``doc_id, spans``.

    Offsets count code points, ends are exclusive. A null or empty text has
    an empty list; every input row gives one output row.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t, min_cost)] for t in texts_of(batch)]
            yield pa.record_batch([batch["doc_id"], pa.array(found, _ARROW_SPANS)], names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, f"doc_id long, spans {SPANS}")


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: str, spans: list[tuple[str, int, int]], mark: str = "[SECRET]") -> str:
    """Put ``mark`` in place of each span, or of each group of overlapping spans."""
    out, done = [], 0
    for _, start, end in spans:
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join([*out, text[done:]])


def redact_secrets(docs: DataFrame, min_cost: float = 12.0) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced; a null text stays null, all other columns stay."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = [None if t is None else redact(t, find_spans(t, min_cost)) for t in batch["text"].to_pylist()]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(rewrite, docs.schema)
