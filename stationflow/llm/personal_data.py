"""Personal data in texts, also where it is disguised.

Detectors find e-mail addresses, IP addresses, card numbers and phone numbers.
They run twice: on the text as it is, and on a normalised copy in which
look-alike letters, spelled-out digits and "(at)"/"dot" disguises are undone.
The copy keeps a record of every change of length, so a find in it maps back to
the exact characters of the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.texts import per_text, text_column

KINDS = ("email", "ip", "card", "phone")

LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# The second condition keeps a match from starting inside a run of digits.
FOUR_PARTS = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])+")
PLUS_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[int, int]


def emails(text: str) -> Iterator[Span]:
    """Each @ with the longest local part before it and a dotted domain behind."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_CHARS:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def ip_addresses(text: str) -> Iterator[Span]:
    for found in FOUR_PARTS.finditer(text):
        parts = [p.lstrip("0") for p in found[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            yield found.span()


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def card_numbers(text: str) -> Iterator[Span]:
    for found in DIGIT_RUN.finditer(text):
        digits = NOT_DIGIT.sub("", found[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            yield found.span()


def phone_numbers(text: str) -> Iterator[Span]:
    for found in PLUS_NUMBER.finditer(text):
        if 10 <= len(NOT_DIGIT.sub("", found[0])) <= 15:
            yield found.span()


DETECTORS: dict[str, Callable[[str], Iterator[Span]]] = {
    "email": emails,
    "ip": ip_addresses,
    "card": card_numbers,
    "phone": phone_numbers,
}

# Cyrillic and Greek letters that look like Latin ones, above their twins.
LOOK_ALIKES = ("авсԁеһіјкӏмпорԛѕтуѵԝхАВСЕНІЈКМОРЅТХУοανικρτυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
               "abcdehijklmnopqstyvwxABCEHIJKMOPSTXYoavikptuABEZHIKMNOPTYX")

# Digit names of the corpus's languages, in the order of their values.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
    "zéro un deux trois quatre cinq six sept huit neuf",
)
DIGIT_OF = {name: str(value) for names in DIGIT_NAMES for value, name in enumerate(names.split())}

_DIGIT = "(?:" + "|".join(sorted(DIGIT_OF, key=len, reverse=True)) + ")"
_INVISIBLE = r"­​-‍⁠﻿"
_AT, _DOT = "(?:at|arroba|@)", r"(?:dot|punto|punkt|point|\.)"
# Disguises that change a text's length: invisible characters, bracketed or
# plain "at" and "dot" words, and runs of three or more spelled digits. A plain
# "at" counts only before a label and another disguise: "look at example.com"
# isn't an address.
DISGUISES = re.compile(
    rf"(?P<none>[{_INVISIBLE}]+)"
    rf"|(?P<at>\s{{0,2}}[\[({{<]\s{{0,2}}{_AT}\s{{0,2}}[\])}}>]\s{{0,2}}"
    rf"|(?<=[a-z0-9])\ {_AT}\ (?=[a-z0-9-]{{1,63}}\s{{0,2}}[\ \[({{<]\s{{0,2}}{_DOT}[\ \])}}>]))"
    rf"|(?P<dot>\s{{0,2}}[\[({{<]\s{{0,2}}{_DOT}\s{{0,2}}[\])}}>]\s{{0,2}}"
    rf"|(?<=[a-z0-9])\ {_DOT}\ (?=[a-z0-9]))"
    rf"|(?P<digits>\b(?:plus\ )?{_DIGIT}(?:[\ -]{_DIGIT}){{2,}}\b)",
    re.IGNORECASE,
)
# A quick test: every text with such a disguise has a match of this pattern.
SUSPECT = re.compile(
    rf"[\ \-\[({{<{_INVISIBLE}](?:(?<=[{_INVISIBLE}])|(?<=[\[({{<])\s{{0,2}}(?:{_AT}|{_DOT})\s{{0,2}}[\])}}>]"
    rf"|(?<=\ ){_DOT}\ |(?<=[\ -]){_DIGIT}[\ -]{_DIGIT}\b)",
    re.IGNORECASE,
)
DIGIT_WORD = re.compile(_DIGIT, re.IGNORECASE)


@cache
def plain_characters() -> dict[int, str]:
    """One ASCII character for each look-alike: the letters above, digits of any
    script, and compatibility forms such as full-width letters. Letters of the
    Latin script aren't look-alikes."""
    table = {}
    for code in range(0x370, 0x1FFFF):
        char = chr(code)
        plain = unicodedata.normalize("NFKC", char)
        if unicodedata.decimal(char, None) is not None:
            table[code] = str(unicodedata.decimal(char))
        elif len(plain) == 1 and "!" <= plain <= "~":
            table[code] = plain
    return table | str.maketrans(*LOOK_ALIKES)


def may_have_look_alikes(text: str) -> bool:
    """False for texts in a Western code page, which holds no look-alike; this
    is far quicker than a search for each of them."""
    try:
        text.encode("cp1252")
    except UnicodeEncodeError:
        return True
    return False


class PlainText:
    """A text without disguises, and the way back to the source's characters."""

    def __init__(self, source: str) -> None:
        same_length = source.translate(plain_characters()) if may_have_look_alikes(source) else source
        parts, at, size = [], 0, 0
        # Where each changed stretch lies: in the plain text, and in the source.
        self.plain: list[Span] = []
        self.source: list[Span] = []
        for found in DISGUISES.finditer(same_length) if SUSPECT.search(same_length) else ():
            new = self._undisguised(found)
            parts += same_length[at : found.start()], new
            size += found.start() - at
            self.plain.append((size, size + len(new)))
            self.source.append(found.span())
            at, size = found.end(), size + len(new)
        self.text = "".join(parts) + same_length[at:]
        self.changed = bool(parts) or same_length != source

    @staticmethod
    def _undisguised(found: re.Match) -> str:
        if found.lastgroup == "digits":
            plus = "+" if found[0][:4].lower() == "plus" else ""
            return plus + "".join(DIGIT_OF[name.lower()] for name in DIGIT_WORD.findall(found[0]))
        return {"none": "", "at": "@", "dot": "."}[found.lastgroup]

    def source_position(self, position: int, end: bool) -> int:
        """The source's boundary for one in the plain text. Inside a changed
        stretch it is the stretch's start, or its end for the end of a span."""
        k = bisect_right(self.plain, (position - end, float("inf"))) - 1
        if k < 0:
            return position
        (_, plain_end), (source_start, source_end) = self.plain[k], self.source[k]
        if position - end < plain_end:
            return source_end if end else source_start
        return source_end + position - plain_end


def in_order(finds: Iterable[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Finds by start, then by kind."""
    return sorted(finds, key=lambda f: (f[1], KINDS.index(f[0]), f[2]))


def find_personal_data(text: str | None) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """The (kind, start, end) finds of a text: those in the text as it is, and
    those that only the undisguised text shows. Ends are exclusive. A disguised
    find that touches an open one of its kind is left out."""
    text = text or ""
    found = {kind: list(detect(text)) for kind, detect in DETECTORS.items()}
    hidden = []
    plain = PlainText(text)
    if plain.changed:
        for kind, detect in DETECTORS.items():
            for start, end in detect(plain.text):
                a, b = plain.source_position(start, False), plain.source_position(end, True)
                at = bisect_right(found[kind], (b, -1))
                if not (at and found[kind][at - 1][1] > a):
                    hidden.append((kind, a, b))
    return in_order((k, *s) for k, spans in found.items() for s in spans), in_order(hidden)


def personal_data(text: Column) -> Column:
    """A struct of two arrays for a text column, ``open`` and ``hidden`` finds,
    each find a struct (kind, start, end) in code points. A null or empty text
    has none."""
    finds = "array<struct<kind: string, start: long, end: long>>"

    def work(texts: list[str | None]) -> pd.DataFrame:
        both = map(find_personal_data, texts)
        rows = [[[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in pair] for pair in both]
        return pd.DataFrame(rows, columns=["open", "hidden"])

    return per_text(lambda: work, f"open {finds}, hidden {finds}")(text)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each find in ``text`` replaced by its kind, as in
    ``[EMAIL]``. Overlapping finds are replaced together, by the kind of the
    first. All rows and columns stay, and a null text stays null."""

    def masked(value: str | None) -> str | None:
        opened, hidden = find_personal_data(value)
        parts, at = [], 0
        for kind, start, end in sorted(opened + hidden, key=lambda s: (s[1], -s[2])):
            if start >= at:
                parts += value[at:start], f"[{kind.upper()}]"
            at = max(at, end)
        return value if not parts else "".join(parts) + value[at:]

    def work(texts: list[str | None]) -> pd.DataFrame:
        return pd.DataFrame({"text": pd.Series(map(masked, texts), dtype=object)})

    return docs.withColumn(text, per_text(lambda: work, "text string")(text_column(docs, text))["text"])


def span_list(finds: Column) -> Column:
    """Finds as text: kind:start:end, comma-joined, by start and then kind."""
    order = F.array(*(F.lit(kind) for kind in KINDS))
    keyed = F.transform(
        finds, lambda f: F.struct(f["start"], F.array_position(order, f["kind"]), f["end"], f["kind"].alias("kind"))
    )
    return F.array_join(F.transform(F.array_sort(keyed), lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def count_of(finds: Column, kind: str) -> Column:
    return F.size(F.filter(finds, lambda f: f["kind"] == kind)).cast("long")


def report_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: the number of open finds of each kind, a digest of
    them, and all finds, disguised ones included, as text."""
    found = docs.select("doc_id", personal_data(text_column(docs, "text")).alias("found")).select("doc_id", "found.open", "found.hidden")
    counts = [count_of(F.col("open"), kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(span_list(F.col("open")), 256).alias("base_sha256"),
        span_list(F.concat("open", "hidden")).alias("spans"),
        F.size("hidden").cast("long").alias("n_hidden"),
    )
