"""Personal data in text, also where it is disguised.

Detectors read emails, IP addresses, card numbers and phone numbers. They run
on the text as it is and again on a normalised copy, in which transducers have
undone common disguises: look-alike and invisible characters, spelled digits,
and words for ``@`` and ``.``. Every transducer records which source
characters each of its output characters came from, so whatever is found in
the copy is reported at its place in the source.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.words import bound_batches
from pitchside.sources.tables import table_path

KINDS = ("email", "ip", "card", "phone")

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match can't begin inside a run of digits: the run's first digit would have matched too.
ADDRESS = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of a local part, ``@`` and a dotted domain, each character looked at once."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        free = at + 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            free = domain.end()
            yield start, free
        at = text.find("@", free)


def luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _byte(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def detect(text: str) -> list[Span]:
    """Every identifier in ``text``, leftmost and non-overlapping per kind, in order."""
    found = [Span(start, 0, end) for start, end in emails(text)]
    found += [Span(m.start(), 1, m.end()) for m in ADDRESS.finditer(text) if all(map(_byte, m.groups()))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append(Span(m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= sum(map(m[0].count, "0123456789")) <= 15:
                found.append(Span(m.start(), 3, m.end()))
    return sorted(found)


class Aligned(NamedTuple):
    """A text with the start and end, in the source, of what each character stands for."""

    text: str
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, text: str) -> Aligned:
        places = np.arange(len(text), dtype=np.int32)
        return cls(text, places, places + 1)

    def rewrite(self, pattern: re.Pattern, replacement: Callable[[re.Match], str], part: re.Pattern | None = None) -> Aligned:
        """Replace every match that changes; the new characters stand for all of the match.

        With ``part``, the matches of that pattern within each match are
        replaced instead, so that every other character keeps its own place.
        """
        texts, starts, ends, done = [], [], [], 0
        matches = pattern.finditer(self.text)
        if part:
            matches = (inner for m in matches for inner in part.finditer(self.text, *m.span()))
        for m in matches:
            if (new := replacement(m)) == m[0]:
                continue
            a, b = m.span()
            texts += [self.text[done:a], new]
            starts += [self.starts[done:a], np.full(len(new), self.starts[a], np.int32)]
            ends += [self.ends[done:a], np.full(len(new), self.ends[b - 1], np.int32)]
            done = b
        if not done:
            return self
        return Aligned(
            "".join([*texts, self.text[done:]]),
            np.concatenate([*starts, self.starts[done:]]),
            np.concatenate([*ends, self.ends[done:]]),
        )


#: Greek and Cyrillic letters that look like Latin ones, in the same order.
LOOKALIKES = dict(zip("АВЕКМНОРСТХаеорсухіјѕԁΑΒΕΖΗΙΚΜΝΟΡΤΥΧο", "ABEKMHOPCTXaeopcyxijsdABEZHIKMNOPTYXo"))
#: Characters that show nothing: soft hyphen, zero-width characters, byte-order mark.
INVISIBLE = "­​‌‍⁠﻿"
#: Digits as spelled in English, German, French and Spanish.
DIGITS = {
    word: str(digit)
    for digit, words in enumerate(
        (
            "zero null zéro cero",
            "one eins un uno",
            "two zwei deux dos",
            "three drei trois tres",
            "four vier quatre cuatro",
            "five fünf cinq cinco",
            "six sechs seis",
            "seven sieben sept siete",
            "eight acht huit ocho",
            "nine neun neuf nueve",
        )
    )
    for word in words.split()
}
AT = "at|ät|arobase|arroba"
DOT = "dot|punkt|point|punto"

_WIDE = "！-～"
_STRANGE = re.compile(f"[{''.join(LOOKALIKES)}{INVISIBLE}{_WIDE}]")
_DIGIT = "|".join(sorted(DIGITS, key=len, reverse=True))
_OPEN, _CLOSE = r"[ ]*[\[({<][ ]*", r"[ ]*[\])}>][ ]*"
# A match can't begin inside a run of spaces: the run's first space would have matched too.
_MARKED = re.compile(rf"(?<! ){_OPEN}(?:({AT}|@)|{DOT}|\.){_CLOSE}", re.IGNORECASE)
_HIDDEN_DOT = rf"(?: +(?:{DOT}) +|{_OPEN}(?:{DOT}|\.){_CLOSE})"
_ANY_DOT = rf"(?:\.|{_HIDDEN_DOT})"
# An IP address: each part a numeral or up to three spelled digits.
_PART = rf"(?:[0-9]{{1,3}}|(?:{_DIGIT})(?:[ ,-]+(?:{_DIGIT})(?!\w)){{0,2}})(?!\w)"
_SPELLED_IP = re.compile(rf"(?<![\w.]){_PART}(?:{_ANY_DOT}{_PART}){{3}}", re.IGNORECASE)
# At least seven spelled digits, as in a phone number; fewer are ordinary prose. "dot" may stand between them.
_SPELLED = re.compile(
    rf"(?<!\w)(?:plus[ -]+)?(?:{_DIGIT})(?:[ ,-]+(?:(?:{DOT})[ ,-]+)?(?:{_DIGIT})(?!\w)){{6,}}", re.IGNORECASE
)
# Fewer count in a row with numerals: "plus 49 one five one 234567".
_NUMBER = rf"(?:[0-9]++|{_DIGIT})(?!\w)"
_MIXED = re.compile(
    rf"(?<!\w)(?:plus[ -]+{_NUMBER}|{_NUMBER}(?=[ ().-]{{1,3}}{_NUMBER}))(?:[ ().-]{{1,3}}{_NUMBER})*", re.IGNORECASE
)
# Both begin with fixed characters and read lower-case text, which makes them quick to search.
_COUNTED = re.compile(rf"(?:plus|{_DIGIT})[ ,().-]+(?:[0-9]|{_DIGIT}|{DOT})")
_COUNTED_ON = re.compile(rf"[0-9][ ().-]{{1,3}}(?:{_DIGIT})")
_WORD = re.compile(r"\w+")
# What is rewritten within such numbers: a plus and the spaces after it, a word.
_SIGN = re.compile(r"(plus)[ -]+|[^\W\d]+", re.IGNORECASE)
# Within spelled ones also what stands between the digits: a dot in any form, or nothing that counts.
_SPELLED_PART = re.compile(r"(plus)[ -]+|[^\W\d]+|[ ,-]+", re.IGNORECASE)
_ADDRESS_PART = re.compile(rf"()(?:{_HIDDEN_DOT}|\.)|[^\W\d]+|[ ,-]+", re.IGNORECASE)
# A name, "@" or a word for it, and a host, whose dots may be disguised.
_NAME, _LABEL = "[A-Za-z0-9._%+-]++", "[A-Za-z0-9-]++"
_SAID = re.compile(
    rf"(?<![A-Za-z0-9._%+-])({_NAME}(?: +(?:{DOT}) +{_NAME}){{0,3}})(?:(@|{_OPEN}(?:{AT}|@){_CLOSE})| +(?:{AT}|@) +)"
    rf"({_LABEL}(?:{_ANY_DOT}{_LABEL})++)(?=( +(?:{DOT})\b)?)",
    re.IGNORECASE,
)
_DOTS = re.compile(_HIDDEN_DOT, re.IGNORECASE)
_FULL_NAME = re.compile(r"[a-z]{2,}[._][a-z]{2,}[0-9]*", re.IGNORECASE)
_HINT = re.compile(
    rf"[\[({{<] *(?:{AT}|{DOT}|[@.]) *[\])}}>]| (?:{DOT}) |[._][a-z]{{2,}}[0-9]* +(?:{AT}|@) ", re.IGNORECASE
)


def _plain(m: re.Match) -> str:
    char = m[0]
    if char in INVISIBLE:
        return ""
    return LOOKALIKES.get(char) or chr(ord(char) - 0xFEE0)


def _digit(m: re.Match) -> str:
    """A part of a spelled number as it is written in figures."""
    if m[1]:
        return "+"
    word = m[0].strip(" ,-").lower()
    return DIGITS.get(word, ".") if word else ""


def _address(m: re.Match) -> str:
    return DIGITS.get(m[0].lower(), "") if m[1] is None else "."


def _mark(m: re.Match) -> str:
    return "@" if m[1] else "."


def _said(m: re.Match) -> str:
    """The address, or the text as it is where it reads like prose: "look at example.com"."""
    name, marked, host, more = m.groups()
    first = _DOTS.search(host)
    if marked:
        meant = first or marked != "@"
    elif first:
        meant = not more or "." not in host[: first.start()]
    else:
        meant = _FULL_NAME.fullmatch(name)
    return f"{_DOTS.sub('.', name)}@{_DOTS.sub('.', host)}" if meant else m[0]


def normalise(text: str) -> Aligned | None:
    """``text`` with its disguises undone, or None if it has none."""
    strange = not text.isascii() and _STRANGE.search(text)
    lower = text.lower()
    spelled = _COUNTED.search(lower) or _COUNTED_ON.search(lower)
    if not (strange or spelled or _HINT.search(text)):
        return None
    copy = Aligned.of(text)
    steps = (
        (_STRANGE, _plain),
        (_SPELLED_IP, _address, _ADDRESS_PART),
        (_SPELLED, _digit, _SPELLED_PART),
        (_MIXED, _digit, _SIGN),
        (_SAID, _said),
        (_MARKED, _mark),
    )
    for step in steps:
        copy = copy.rewrite(*step)
    return copy


def _same(text: str, plain: Span, start: int, end: int) -> bool:
    """Whether a span adds nothing to ``plain``, or only a digit's word beside it."""
    if plain.start <= start and end <= plain.end:
        return True
    if not start <= plain.start <= plain.end <= end:
        return False
    return (text[start : plain.start] + text[plain.end : end]).strip(" ().-").lower() in DIGITS


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Identifiers in the text as it is, and those that only its normalised copy shows.

    Of the second kind, a span inside one of the first kind is left out, and
    so is one that only adds a digit's word: "+49 151 2345678 one day".
    """
    plain = detect(text)
    copy = normalise(text)
    if not copy:
        return plain, []
    own = [[x for x in plain if x.kind == kind] for kind in range(len(KINDS))]
    hidden = set()
    for start, kind, end in detect(copy.text):
        a, b = int(copy.starts[start]), int(copy.ends[end - 1])
        # Spans of one kind don't overlap, so only the two around the place can be the same.
        near = bisect_right(own[kind], a, key=lambda x: x.start)
        if not any(_same(text, x, a, b) for x in own[kind][max(0, near - 1) : near + 1]):
            hidden.add(Span(a, kind, b))
    return plain, sorted(hidden)


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())]))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for text in batch["text"]:
            plain, hidden = find_spans(text.as_py() or "")
            spans = sorted([(s, False) for s in plain] + [(s, True) for s in hidden])
            found.append([{"kind": KINDS[s.kind], "start": s.start, "end": s.end, "disguised": d} for s, d in spans])
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, _SPANS)], ["id", "spans"])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The personal data in each whole text: ``id_col`` and ``spans``.

    ``spans`` is an array of ``kind`` (email, ip, card or phone), ``start`` and
    ``end`` (code points, end exclusive) and ``disguised``, by start and then
    kind. A null or empty text has no spans. Each row is read by itself, so
    repeated rows and null ids need no care; the id may have any type. Other
    columns are not read.
    """
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    spans = "array<struct<kind:string,start:long,end:long,disguised:boolean>>"
    schema = rows.select("id", F.lit(None).cast(spans).alias("spans")).schema
    return rows.mapInArrow(_find, schema).withColumnRenamed("id", id_col)


def redacted(text: str) -> str:
    """``text`` with each identifier replaced by its kind in angle brackets; overlapping ones become one."""
    plain, hidden = find_spans(text)
    parts, done = [], 0
    for start, kind, end in sorted([*plain, *hidden]):
        if start >= done:
            parts += [text[done:start], f"<{KINDS[kind].upper()}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redact_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every identifier in ``text_col`` replaced by ``<EMAIL>``, ``<IP>``, ``<CARD>`` or ``<PHONE>``.

    All other columns and null texts stay as they are.
    """
    bound_batches(docs.sparkSession)

    @F.pandas_udf("string")
    def clean(texts):
        return texts.map(redacted, na_action="ignore")

    return docs.withColumn(text_col, clean(F.col(text_col)))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of the whole document table, with counts and a digest of what is not disguised."""
    found = find_personal_data(spark.read.parquet(table_path(data_dir, "documents")))
    plain = F.filter("spans", lambda s: ~s["disguised"])

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind):
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(listed(plain), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
        F.size(F.filter("spans", lambda s: s["disguised"])).cast("long").alias("n_disguised"),
    )
