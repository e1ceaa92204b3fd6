"""Personal data in texts, disguised spellings included.

Plain e-mail addresses, IP addresses, card numbers and phone numbers are found as
they stand.  A transducer then rewrites disguises: look-alike characters, spelled
digits, and "at" and "dot" written as words or in brackets.  It notes which source
characters each rewritten character came from, so what is found in the rewritten
text is reported at its place in the source.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

#: Characters that look like an ASCII one: Cyrillic and Greek letters, special signs; full-width forms follow.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o", "р": "p", "ѕ": "s",
    "т": "t", "у": "y", "х": "x", "А": "A", "В": "B", "С": "C", "Е": "E", "Н": "H", "І": "I", "К": "K", "М": "M", "О": "O",
    "Р": "P", "Т": "T", "Х": "X", "α": "a", "ο": "o", "ν": "v", "․": ".", "。": ".", "﹒": ".", "﹫": "@", "‐": "-", "‑": "-",
    "–": "-", "−": "-", " ": " ", " ": " ", " ": " ",
    **{chr(ord(c) + 0xFEE0): c for c in string.ascii_letters + string.digits + "@.+-()"},
}
#: Spelled digits in English, German, French and Spanish.
SPELLED = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6", "sieben": "7", "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9",
}
#: Words between plain "at" and "dot" that make them ordinary words, as in "look at the dot".
DETERMINERS = frozenset("a an the this that these those each every any some no one my your his her its our their".split())
#: Numbers with fewer digits are no personal data; an IP address has four at least.
LEAST_DIGITS = 4

_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_LOOKALIKE_TABLE = str.maketrans(LOOKALIKES)
_ALIKE = re.compile("[" + re.escape("".join(LOOKALIKES)) + "]")
_DIGIT_WORD = "(?:" + "|".join(sorted(SPELLED, key=len, reverse=True)) + ")"
_AT = r"(?: ?[\[({<] ?(?:at|@) ?[\])}>] ?| at )"
_DOT = r"(?: ?[\[({<] ?(?:dot|\.) ?[\])}>] ?| dot )"
_ADDRESS = re.compile(rf"({_AT}|@)[A-Za-z0-9-]+(?:(?:{_DOT}|\.)[A-Za-z0-9-]+)+", re.IGNORECASE)
_SIGN = re.compile(rf"({_AT})|({_DOT})", re.IGNORECASE)
# cheap signs, in lower-case text, that the rules above may apply
_HINT = re.compile(r"[ \[({<](?:dot[ \])}>]|at ?[\])}>]|[.@] ?[\])}>])")
# figures and spelled digits in one run, with what may stand between them
_NUMBER = rf"(?:{_DIGIT_WORD}|[0-9]++)"
_DIGIT_RUN = re.compile(rf"(?<!\w)(?:plus[ ]?)?{_NUMBER}(?:(?:{_DOT}|[ ().-]{{1,3}}){_NUMBER})+(?!\w)", re.IGNORECASE)
_DIGIT = re.compile(rf"(plus[ ]?)|({_DIGIT_WORD})|({_DOT})|[0-9]+", re.IGNORECASE)
_DOT_SIGN = re.compile(_DOT, re.IGNORECASE)

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Personal data as it stands: kind, start and end, by kind and place."""
    found = [("email", *m) for m in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in m.group().split("."))]
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c in string.digits for c in m.group()) <= 15]
    return found


@dataclass
class Rewritten:
    """A text under rewriting, and for each character the source span that it stands for."""

    text: str
    starts: list[int] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)

    def replace(self, changes: list[tuple[int, int, str]]) -> Rewritten:
        """Put other characters in place of some stretches, given in order and without overlap."""
        starts, ends = self.starts or range(len(self.text)), self.ends or range(1, len(self.text) + 1)
        out, at = Rewritten(""), 0
        parts: list[str] = []
        for start, end, new in [*changes, (len(self.text), len(self.text), "")]:
            parts += [self.text[at:start], new]
            out.starts += [*starts[at:start], *[starts[start]] * len(new)] if new else starts[at:start]
            out.ends += [*ends[at:start], *[ends[end - 1]] * len(new)] if new else ends[at:start]
            at = end
        out.text = "".join(parts)
        return out


def _number_changes(run: re.Match) -> list[tuple[int, int, str]]:
    """Figures for the spelled digits of a run, without gaps between them, and dots for disguised ones."""
    changes, digits, spelled_to = [], 0, -1
    for m in _DIGIT.finditer(run.group()):
        start, end = run.start() + m.start(), run.start() + m.end()
        if m.group(2):
            if spelled_to >= 0:
                changes.append((spelled_to, start, ""))
            changes.append((start, end, SPELLED.get(m.group().lower(), m.group())))
        elif m.group(1) or m.group(3):
            changes.append((start, end, "+" if m.group(1) else "."))
        digits += 1 if m.group(2) else 0 if m.group(1) or m.group(3) else end - start
        spelled_to = end if m.group(2) else -1
    return changes if digits >= LEAST_DIGITS else []


def _address_changes(text: str) -> Iterator[tuple[int, int, str]]:
    """Signs for the disguised ones of e-mail addresses, on both sides of the at-sign."""
    dots = {m.end(): m.start() for m in _DOT_SIGN.finditer(text)}
    for address in _ADDRESS.finditer(text):
        signs = [(address.start() + m.start(), address.start() + m.end(), "@" if m.group(1) else ".") for m in _SIGN.finditer(address.group())]
        if address.group(1).lower() == " at ":
            names = re.split(r"[^A-Za-z0-9-]+", address.group()[4:])
            if len(signs) < 2 or names[0].lower() in DETERMINERS or len(names[-1]) < 2 or not names[-1].isalpha():
                continue
        yield from signs
        at = address.start()
        while at > 0:
            while at > 0 and text[at - 1] in _LOCAL:
                at -= 1
            if at not in dots or dots[at] == 0 or text[dots[at] - 1] not in _LOCAL:
                break
            yield dots[at], at, "."
            at = dots[at]


def rewrite(text: str) -> Rewritten | None:
    """Undo disguises; None if the text has none."""
    alike = _ALIKE.search(text)
    plain = text.translate(_LOOKALIKE_TABLE) if alike else text
    wanted = [change for run in _DIGIT_RUN.finditer(plain) for change in _number_changes(run)]
    if _HINT.search(plain.lower()):
        wanted += _address_changes(plain)
    changes: list[tuple[int, int, str]] = []
    for change in sorted(wanted):
        if not changes or change[0] >= changes[-1][1]:
            changes.append(change)
    if not alike and not changes:
        return None
    return Rewritten(plain).replace(changes)


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Personal data that shows only after rewriting, at its place in the source; none lies within a plain span of its kind."""
    other = rewrite(text)
    if other is None:
        return []
    spans = [(kind, other.starts[a], other.ends[b - 1]) for kind, a, b in plain_spans(other.text)]
    return [s for s in spans if not any(s[0] == k and a <= s[1] and s[2] <= b for k, a, b in plain)]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        columns: tuple[list, list] = ([], [])
        for value in batch.column("text"):
            text = value.as_py() or ""
            plain = plain_spans(text)
            for column, spans in zip(columns, (plain, disguised_spans(text, plain)), strict=True):
                column.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *[pa.array(c, type=kind) for c in columns]],
                                         names=["doc_id", "plain", "disguised"])


def find_private_data(docs: DataFrame) -> DataFrame:
    """Personal data in every text.

    docs needs doc_id and text; other columns are ignored and repeated rows are
    searched each.  Returns doc_id, plain and disguised: arrays of kind, start and
    end (code points, end exclusive), by kind in the order of KINDS and then by
    place.  Null and empty texts give empty arrays.
    """
    spans = "array<struct<kind string, start long, end long>>"
    return docs.select("doc_id", "text").mapInArrow(_find, f"doc_id long, plain {spans}, disguised {spans}")


def redact(text: str, spans: list[Span], mark: Callable[[str], str] = "[{}]".format) -> str:
    """The text with a mark in place of every span; overlapping spans get the mark of the first."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], mark(kind)]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def span_list(spans: str) -> Column:
    """An array of spans as text: kind:start:end by kind and place, joined by commas."""
    order = F.transform(spans, lambda s: F.struct(
        F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("k"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.array_join(F.transform(F.array_sort(order), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
