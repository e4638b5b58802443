"""Text clean-up of spreadsheet cells and labels.

Headers are compared without case, accents or extra white space.  Column functions do
this for Latin letters, each of which has one plain form.  Spark has no Unicode
decomposition, so cells with other characters go through a vectorised pandas function.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@functools.cache
def _marks() -> dict[int, None]:
    """Translation table that deletes every combining character."""
    return dict.fromkeys(c for c in range(0x300, sys.maxunicode + 1) if unicodedata.combining(chr(c)))


def fold(texts: pd.Series) -> pd.Series:
    """Trimmed, lower-case compatibility forms without accents, white space runs as one blank."""
    bare = texts.str.strip().str.lower().str.normalize("NFKD").str.translate(_marks())
    return bare.str.replace(r"\s+", " ", regex=True)


@functools.cache
def _latin() -> tuple[str, str]:
    """Latin characters beyond ASCII that fold to one character, and what they fold to."""
    chars = pd.Series([chr(c) for c in range(0x80, 0x250)])
    folded = fold(chars)
    single = (folded.str.len() == 1) & (folded != " ")
    return "".join(chars[single]), "".join(folded[single])


@functools.cache
def _unusual_char() -> str:
    """Regular expression for a character that is neither ASCII nor in ``_latin``.

    Most characters are ASCII, so the ranges of ``_latin`` are only looked at for others.
    """
    runs = []
    for char in _latin()[0]:
        if runs and ord(char) == ord(runs[-1][1]) + 1:
            runs[-1][1] = char
        else:
            runs.append([char, char])
    return rf"[^\x00-\x7F](?<![{''.join(f'{first}-{last}' for first, last in runs)}])"


def _unusual(text: Column) -> Column:
    return text.rlike(_unusual_char())


def latin_spellings(word: str) -> str:
    """Regular expression for a plain lower-case word in any case and with any accents of Latin letters."""
    chars, folded = _latin()
    variants = {c: c + c.upper() + "".join(a for a, b in zip(chars, folded) if b == c) for c in set(word)}
    return "".join(f"[{variants[c]}]" for c in word)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _fold_arrays(arrays: pd.Series) -> pd.Series:
    cells = arrays.explode().dropna()
    folded = dict(zip(cells.unique(), fold(pd.Series(cells.unique(), dtype="object")))) if len(cells) else {}
    return arrays.map(lambda row: [folded.get(c) for c in row], na_action="ignore")


def has_unusual_cells(cells: Column) -> Column:
    """Whether ``normalize_latin_cells`` is not enough for an array column; false for NULL."""
    return F.coalesce(_unusual(F.array_join(cells, "")), F.lit(False))


def normalize_latin_cells(cells: Column) -> Column:
    """Fold every cell of an array column, where all characters are Latin ones, without Python."""
    blanks = lambda c: F.regexp_replace(c, r"[\s\x0B\x1C-\x1F]+", " ")
    return F.transform(cells, lambda c: F.lower(F.translate(F.trim(blanks(c)), *_latin())))


def normalize_cells(cells: Column) -> Column:
    """Fold every cell of an array column; NULL cells and arrays stay NULL."""
    other = F.transform(cells, lambda c: F.when(_unusual(c), c))
    return F.zip_with(normalize_latin_cells(cells), _fold_arrays(other), lambda a, b: F.coalesce(b, a))


def clean_label(label: Column) -> Column:
    """Strip Unicode white space at both ends and upper-case; accents stay."""
    return F.upper(F.regexp_replace(label, r"(?U)^\s+|\s+$", ""))
