"""Personal data in texts, disguised forms included, with spans in the source text.

Plain patterns find e-mail addresses, IPv4 addresses, payment card numbers and
phone numbers.  People also write them in disguise: with look-alike letters, with
digits as words, with "at" and "dot" spelled out, as HTML entities, or with invisible
characters in between.  A text that shows such signs
is rewritten by small transducers that remember where each character came from;
the plain patterns then run on the rewritten text, and what they find is mapped
back to the source characters.
"""

from __future__ import annotations

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapipe.llm.common import read_documents

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

# From the @ on; the part before it is read backwards, which keeps the search linear.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL_END = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = dict(zip("аеорсухікѕјԁԛԝвмнтһӏгѵүАВЕКМНОРСТХІЅЈӀԌԚԜҮѴοανρικυτεγσχηωϳΑΒΕΖΗΙΚΜΝΟΡΤΥΧϹͿ",
                       "aeopcyxiksjdqwbmhthlrvyABEKMHOPCTXISJIGQWYVoavpikuteyoxnwjABEZHIKMNOPTYXCJ"))
# English, French, Spanish and German.
DIGIT_WORDS = {
    word: str(digit)
    for words in (
        "zero one two three four five six seven eight nine",
        "zéro un deux trois quatre cinq six sept huit neuf",
        "cero uno dos tres cuatro cinco seis siete ocho nueve",
        "null eins zwei drei vier fünf sechs sieben acht neun",
    )
    for digit, word in enumerate(words.split())
}


def _disguised_characters() -> dict[str, str]:
    """Look-alike and styled letters, full-width ASCII and the decimal digits of all scripts."""
    table = dict(LOOK_ALIKES)
    table.update((chr(c + 0xFEE0), chr(c)) for c in range(0x21, 0x7F))
    for c in range(0x80, 0x20000):
        digit = unicodedata.decimal(chr(c), None)
        letter = unicodedata.normalize("NFKC", chr(c))
        if digit is not None:
            table.setdefault(chr(c), str(digit))
        elif len(letter) == 1 and letter.isascii() and letter.isalpha():
            table.setdefault(chr(c), letter)
        elif letter in LOOK_ALIKES:  # styled Greek letters
            table.setdefault(chr(c), LOOK_ALIKES[letter])
    return table


_PLAIN_TABLE = str.maketrans(_disguised_characters())

# Soft hyphens, joiners, direction marks and spaces without width.
_INVISIBLE = re.compile("[\u00AD\u061C\u180E\u200B-\u200F\u202A-\u202E\u2060-\u2064\u2066-\u2069\uFEFF]")
_ENTITY = re.compile(r"&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|commat|period|plus|lowbar|hyphen|shy|nbsp);")

# Longer words first, as "un" also begins "uno".
_WORD = "|".join(sorted(DIGIT_WORDS, key=len, reverse=True))
_OPEN, _CLOSE = r"[\[({<_*]\s*", r"\s*[\])}>_*]"
_POINT = rf"\s*{_OPEN}(?:dot|point|punto|punkt|\.){_CLOSE}\s*|\s+dot\s+"
# "point" and its like are common words, so they need a clear sign before them.
_ANY_POINT = rf"{_POINT}|\s+(?:point|punto|punkt)\s+"
_AT = rf"{_OPEN}(?:at|arroba|arobase|ät|@){_CLOSE}"
_AT_WORD = r"arroba|arobase|klammeraffe"
# Three or more digits, of which one at least is a word: "four one 5-six".
_SPELLED = re.compile(
    rf"(?<![A-Za-z0-9])(?:(?:plus|más)\s+)?(?:(?:{_WORD}|[0-9])(?:{_POINT}|[ .-]{{0,2}})){{2,}}(?:{_WORD}|[0-9]+)(?![A-Za-z])",
    re.IGNORECASE,
)
_SPELLED_PART = re.compile(rf"({_WORD})|((?:plus|más)\s+)|({_POINT})|([0-9]+)|(\s+)|([.-])", re.IGNORECASE)
_HAS_WORD = re.compile(rf"{_WORD}", re.IGNORECASE)
# name [at] host.org, name arroba host punto org; name at host dot org; name@host (dot) org
_MAIL = re.compile(
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:"
    rf"(\s*{_AT}\s*|\s+(?:{_AT_WORD})\s+)[A-Za-z0-9-]++(?:(?:{_ANY_POINT}|\.)[A-Za-z0-9-]++)++"
    rf"|(?:(\s+at\s+)|(\s*@\s*))[A-Za-z0-9-]++(?:(?:{_POINT}|\.)[A-Za-z0-9-]++)++)",
    re.IGNORECASE,
)
_POINTS = re.compile(_ANY_POINT, re.IGNORECASE)
# What a text in small letters must hold to be rewritten at all.
_HINT = re.compile(
    rf"(?<![a-z])dot(?![a-z])|{_AT}|{_OPEN}(?:point|punto|punkt|\.){_CLOSE}|{_AT_WORD}"
    rf"|\bat\s+[a-z0-9-]+\.[a-z0-9]|(?:{_WORD})[ .-]{{1,2}}(?:{_WORD}|[0-9])"
)
# What tells a mailbox from a word before "at": john.doe, jane_d, j.doe5, or "contact: sales".
_MAILBOX = re.compile(r"[A-Za-z]+(?:[._][A-Za-z]+)+[0-9]*")
_INTRODUCED = re.compile(r"\b(?:(?:e-?)?mail(?:to)?|contact|write)(?:\s+(?:to|is|address))*(?:\s*:\s*|\s+)\Z", re.IGNORECASE)
_NO_MAILBOX = {*"me us him her them you it one someone form page details address addresses server list e.g i.e a.m p.m".split()}
_NAMED_HOST = re.compile(r".*\.(?:[A-Za-z]{2,}|xn--[A-Za-z0-9-]+)", re.IGNORECASE)


def _luhn(digits: str) -> bool:
    twice = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    last = 0
    for m in _DOMAIN.finditer(text):
        start = at = m.start()
        while start > last:
            low = max(last, start - 64)
            stops = [x.end() for x in _LOCAL_END.finditer(text, low, start)]
            if stops:
                start = low = stops[-1]
                break
            start = low
        if start < at:
            last = m.end()
            yield start, last


def _ips(text: str) -> Iterator[Span]:
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.groups()):
            yield m.span()


def _cards(text: str) -> Iterator[Span]:
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m.group().replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                yield m.span()


def _phones(text: str) -> Iterator[Span]:
    for m in _PHONE.finditer(text):
        if 9 <= sum("0" <= c <= "9" for c in m.group()) <= 15:
            yield m.span()


FINDERS = dict(zip(KINDS, (_emails, _ips, _cards, _phones)))


class _Rewrite:
    """A rewritten text whose spans can be mapped back to the text it came from.

    ``before`` is the rewriting that made ``source``, if any.
    """

    def __init__(self, source: str, edits: list[tuple[int, int, str]], before: _Rewrite | None = None):
        self.before = before
        parts, self.new, self.old, at, length = [], [], [], 0, 0
        for start, stop, put in edits:
            for begin, end, part in ((at, start, source[at:start]), (start, stop, put)):
                if part:
                    parts.append(part)
                    self.new.append(length)
                    self.old.append((begin, end, len(part) == end - begin))
                    length += len(part)
            at = stop
        parts.append(source[at:])
        self.new.append(length)
        self.old.append((at, len(source), True))
        self.text = "".join(parts)

    def _source(self, at: int) -> Span:
        i = bisect_right(self.new, at) - 1
        begin, end, even = self.old[i]
        return (begin + at - self.new[i], begin + at - self.new[i] + 1) if even else (begin, end)

    def back(self, span: Span) -> Span:
        span = self._source(span[0])[0], self._source(span[1] - 1)[1]
        return self.before.back(span) if self.before else span


def _hidden_edits(text: str) -> list[tuple[int, int, str]]:
    """HTML entities to their characters; invisible characters go."""
    found = [] if text.isascii() else [(*m.span(), "") for m in _INVISIBLE.finditer(text)]
    if "&" in text:
        for m in _ENTITY.finditer(text):
            found.append((*m.span(), _INVISIBLE.sub("", html.unescape(m.group()).translate(_PLAIN_TABLE))))
    return sorted(found)


def _spelled_edits(text: str) -> Iterator[tuple[int, int, str]]:
    """Digit words to digits, "plus" to +, spelled points to dots; blanks between digits go.

    Where all digits are written as such, only the points change.
    """
    for m in _SPELLED.finditer(text):
        words = _HAS_WORD.search(m.group())
        if words or _POINTS.search(m.group()):
            for p in _SPELLED_PART.finditer(text, m.start(), m.end()):
                word, plus, point, _, blank, _ = p.groups()
                if point or words and (word or plus or blank):
                    yield *p.span(), DIGIT_WORDS[word.lower()] if word else "+" if plus else "." if point else ""


def _is_mailbox(text: str, start: int, stop: int) -> bool:
    name = text[start:stop]
    if name.lower() in _NO_MAILBOX:
        return False
    return bool(_MAILBOX.fullmatch(name) or _INTRODUCED.search(text[max(0, start - 40) : start]))


def _mail_edits(text: str) -> Iterator[tuple[int, int, str]]:
    """Disguised "at" to @ and "dot" to a dot, where they form an address.

    A bare word "at" counts before a host whose dots are spelled out, and before a
    plain host if a mailbox name precedes it, so that "look at example.org" stays
    as it is.
    """
    at = 0
    while m := _MAIL.search(text, at):
        sign, host = max(m.start(1), m.start(2), m.start(3)), max(m.end(1), m.end(2), m.end(3))
        points = [p.span() for p in _POINTS.finditer(text, host, m.end())]
        bare = m.group(2) and _NAMED_HOST.fullmatch(text, host, m.end()) and _is_mailbox(text, m.start(), sign)
        if m.group(1) or points or bare:
            yield sign, host, "@"
            yield from ((*p, ".") for p in points)
            at = m.end()
        else:
            # In "me at john.doe at example.org" the first host is a name.
            at = host if m.group(2) else m.end()


def find_spans(text: str | None) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """(plain spans, further spans) as (kind, start, end), each in order of kind and start.

    Offsets count code points, ends are exclusive.  A further span is one that
    only the rewritten text shows and that no plain span of its kind covers.
    """
    text = text or ""
    plain = {kind: list(find(text)) for kind, find in FINDERS.items()}
    further: dict[str, set[Span]] = {kind: set() for kind in KINDS}
    even = text if text.isascii() else text.translate(_PLAIN_TABLE)
    hidden = _hidden_edits(even)
    steps, shown = [], None
    if hidden or even != text:
        shown = _Rewrite(even, hidden)
        steps.append(shown)
        even = shown.text
    if _HINT.search(even.lower()):
        for edits in (list(_spelled_edits(even)), list(_mail_edits(even))):
            if edits:
                steps.append(_Rewrite(even, edits, shown))
    for step in steps:
        for kind, find in FINDERS.items():
            for span in map(step.back, find(step.text)):
                if not any(a <= span[0] and span[1] <= b for a, b in plain[kind]):
                    further[kind].add(span)
    return tuple([(k, *s) for k in KINDS for s in sorted(found[k])] for found in (plain, further))


def redact_text(text: str) -> str:
    """``text`` with every span replaced by its kind in angle brackets; of overlapping spans, the union."""
    merged: list[list] = []
    for kind, start, end in sorted((s for found in find_spans(text) for s in found), key=lambda s: s[1:]):
        if merged and start < merged[-1][2]:
            merged[-1][2] = max(end, merged[-1][2])
        else:
            merged.append([kind, start, end])
    parts, at = [], 0
    for kind, start, end in merged:
        parts += text[at:start], f"<{kind}>"
        at = end
    return "".join(parts) + text[at:]


SPANS = "plain array<struct<kind string, start long, end long>>, further array<struct<kind string, start long, end long>>"


def personal_data(text: Column) -> Column:
    """Struct of the plain and the further spans of a text column; NULL counts as empty."""

    @F.pandas_udf(SPANS)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            both = [
                [[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in find_spans(t)] for t in texts
            ]
            yield pd.DataFrame(both, columns=["plain", "further"])

    return found(text)


def redact(text: Column) -> Column:
    """The text column with all personal data replaced; NULL stays NULL."""

    @F.pandas_udf("string")
    def cleaned(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(redact_text, na_action="ignore")

    return cleaned(text)


def _only(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def _joined(spans: Column) -> Column:
    """``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: plain spans by kind, a digest of them, and the list of all spans."""
    found = read_documents(spark, data_dir).select("doc_id", personal_data(F.col("text")).alias("found"))
    both = F.concat("found.plain", "found.further")
    every = [F.array_sort(_only(both, kind)) for kind in KINDS]
    return found.select(
        "doc_id",
        *[F.size(_only(F.col("found.plain"), kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_joined(F.col("found.plain")), 256).alias("base_sha256"),
        _joined(F.concat(*every)).alias("spans"),
    )
