"""Secrets in documents: fixed shapes, and literals assigned to names that suggest a secret."""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.sources.tables import read_table


class Span(NamedTuple):
    """A finding; offsets are code points, the end is exclusive."""

    start: int
    order: int  # of kinds that start at the same place
    kind: str
    end: int


KINDS = ("assign", "access", "hex", "literal")

_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api")
_ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")


def _span(kind: str, start: int, end: int) -> Span:
    return Span(start, KINDS.index(kind), kind, end)


def shaped_spans(text: str, lowered: str) -> list[Span]:
    """Key words followed by a value of 6 or more characters, access key ids of 20 or more and
    hexadecimal runs of 24 or more. Per kind the matches are leftmost and don't overlap."""
    found = [_span("hex", *match.span()) for match in _HEX.finditer(text)]
    if "AKIA" in text:
        found += [_span("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    if any(word in lowered for word in _ASSIGN_WORDS):
        found += [_span("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    return sorted(found)


# How strongly a word in a target's name suggests that its value is secret.
NAME_WEIGHTS = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "pass": 0.8, "secret": 1.0,
    "token": 0.9, "apikey": 1.0, "credential": 0.9, "credentials": 0.9, "private": 0.7, "auth": 0.6,
    "key": 0.6, "signature": 0.5,
}
# Values that stand for a secret which is kept elsewhere.
_PLACEHOLDER = re.compile(r"(?i)change.?me|example|placeholder|your.|dummy|redacted|^(.)\1*$|[<{$*]")
_NAME_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")
_STRING = (
    r"""(?:[rRbBuUfF]{1,2})?(?:\"{3}(?:[^"\\]|\\[\s\S]|"(?!""))*+"{3}|'{3}(?:[^'\\]|\\[\s\S]|'(?!''))*+'{3}"""
    r"""|"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+')"""
)
_OPERAND = rf"(?:{_STRING}|[A-Za-z_][\w.]*+(?!\())"
_ASSIGNMENT = re.compile(
    rf"""(?<![\w.-])(?P<name>[A-Za-z_][\w.-]*)["']?\]?"""
    r"""(?:[ \t]*:[ \t]*[A-Za-z_][\w.]*+(?=[ \t]*=(?!=)))?"""  # the type of an annotated name
    r"""[ \t]*(?::=|=>|=(?!=)|:(?!:))[ \t]*"""
    rf"""(?:(?P<listed>[\[({{]\s*+(?:{_OPERAND}\s*+[,+]?\s*+)++[\])}}])"""
    rf"""|(?P<joined>{_STRING}(?:[ \t]*\+[ \t]*{_OPERAND})*)|(?P<bare>[^\s"',;]+))"""
)
_PART = re.compile(rf"(?P<string>{_STRING})|[A-Za-z_][\w.]*")
# Unquoted values of configuration files. Calls, indexing and dotted names are code, and so are words
# without a digit, which can't be told from names.
_BARE_LITERAL = re.compile(r"(?![A-Za-z_]\w*(?:\.[A-Za-z_]\w*)+$)(?=.*\d)[^()\[\]{}<>|\\]+")


def name_weight(name: str) -> float:
    """The largest weight of a word, or of a plural's singular, in a name written in snake, kebab, dotted
    or camel case."""
    words = [word.lower() for word in _NAME_WORDS.findall(name)]
    return max((NAME_WEIGHTS.get(form, 0.0) for word in words for form in (word, word.removesuffix("s"))), default=0.0)


def _inside_quotes(text: str, start: int, end: int) -> tuple[int, int]:
    """Where the content of a string literal lies, without its prefix and quotes."""
    while text[start] not in "\"'":
        start += 1
    quotes = 3 if end - start >= 6 and text[start : start + 3] == text[start] * 3 else 1
    return start + quotes, end - quotes


def literal_weight(literal: str) -> float:
    """0 for short, plain or placeholder values, up to 1 for values with 40 bits of variety."""
    if len(literal) < 6 or _PLACEHOLDER.search(literal) or literal.isalpha() and literal.islower():
        return 0.0
    counts = Counter(literal)
    bits = -sum(n * math.log2(n / len(literal)) for n in counts.values())
    return min(1.0, bits / 40)


class _Value(list):
    """What a name stands for: places of literals, and the values of other names."""

    #: The first literals, repeated ones included, which mostly tell how secret the value looks.
    sample: tuple[tuple[int, int], ...] = ()

    def places(self, seen: set[int]) -> list[tuple[int, int]]:
        """All literals in order, without those of values that were ``seen``."""
        found, left = [], [self]
        while left:
            part = left.pop()
            if isinstance(part, tuple):
                found.append(part)
            elif id(part) not in seen:
                seen.add(id(part))
                left += reversed(part)
        return found


def assigned_spans(text: str, threshold: float = 0.45) -> list[Span]:
    """Literals that reach a name which suggests a secret, directly or through other names.

    Assignments of source code and configuration files (``name = "value"``, ``name: value``,
    ``"name" => 'value'``, triple-quoted strings, strings joined by +, lists of strings) are read in
    order. A name used as a value stands for the literals last assigned to it, so
    ``part = "..."; db_password = part`` reports the literal where it is written. All parts of a joined
    secret are reported, however short; the strings of a list are judged one by one.
    """
    constants: dict[str, _Value] = {}
    values, reported, found = [], set(), set()  # all values are kept, so that their ids stay their own

    def looks_secret(weight: float, places: Iterable[tuple[int, int]]) -> bool:
        return weight * literal_weight("".join(text[a:b] for a, b in places)) >= threshold

    for match in _ASSIGNMENT.finditer(text):
        value, sample = _Value(), ()
        start, end = match.span(match.lastgroup)
        if match["bare"] and match["bare"] not in constants:
            if _BARE_LITERAL.fullmatch(match["bare"]):
                value.append((start, end))
                sample = ((start, end),)
        else:
            for part in _PART.finditer(text, start, end):
                if part["string"]:
                    value.append(_inside_quotes(text, *part.span()))
                    sample += (value[-1],) if len(sample) < 64 else ()
                elif part[0] in constants:
                    value.append(constants[part[0]])
                    sample += value[-1].sample
        value.sample = sample[:64]
        values.append(value)
        constants[match["name"]] = value
        weight = name_weight(match["name"])
        if not weight:
            continue
        if match["listed"] and "," in _PART.sub("", match["listed"]):
            for part in value:
                places = [part] if isinstance(part, tuple) else part.places(set())
                if looks_secret(weight, places):
                    found.update(places)
        elif looks_secret(weight, value.sample) or looks_secret(weight, value.places(set())):
            found.update(value.places(reported))
    return sorted(_span("literal", a, b) for a, b in found if b > a)


def secret_spans(text: str) -> tuple[list[Span], list[Span]]:
    """The spans of fixed shapes, and the assigned literals that don't lie within one of them."""
    lowered = text.lower()
    shaped = shaped_spans(text, lowered)
    if not ("=" in text or ":" in text) or not any(word in lowered for word in NAME_WEIGHTS):
        return shaped, []
    # By start, with the furthest end of all spans up to each.
    starts = [span.start for span in shaped]
    ends = list(accumulate((span.end for span in shaped), max))

    def covered(span: Span) -> bool:
        before = bisect_right(starts, span.start)
        return before > 0 and span.end <= ends[before - 1]

    return shaped, [span for span in assigned_spans(text) if not covered(span)]


def joined(spans: list[Span]) -> str:
    return ",".join(f"{span.kind}:{span.start}:{span.end}" for span in spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every document's whole text, one row per row of ``docs``: doc_id; n_assign,
    n_access and n_hex, the spans of each fixed shape; base_sha256, the digest of those spans; and
    spans, all of them as ``kind:start:end`` by start, assigned literals included.

    A null or empty text has no spans. Other columns of ``docs`` are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in pc.fill_null(batch.column(1), "").to_pylist():
                shaped, extra = secret_spans(text)
                kinds = Counter(span.kind for span in shaped)
                digest = hashlib.sha256(joined(shaped).encode()).hexdigest()
                rows.append((kinds["assign"], kinds["access"], kinds["hex"], digest, joined(sorted(shaped + extra))))
            n_assign, n_access, n_hex, digests, spans = zip(*rows) if rows else [()] * 5
            counts = [pa.array(column, pa.int64()) for column in (n_assign, n_access, n_hex)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, pa.array(digests, pa.string()), pa.array(spans, pa.string())],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )


def redact(text: str, mark: str = "[secret]") -> str:
    """The text with every secret replaced by ``mark``; overlapping spans give one mark."""
    shaped, extra = secret_spans(text)
    parts, done = [], 0
    for span in sorted(shaped + extra):
        if span.start >= done:
            parts += [text[done : span.start], mark]
        done = max(done, span.end)
    return "".join([*parts, text[done:]])


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced by a mark. Null texts stay null, and all
    columns and rows are kept."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [None if text is None else redact(text) for text in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(clean, docs.schema)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return find_secrets(read_table(spark, tables_dir, "documents"))
