"""Number and date formatting and parsing as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits that always read back as the same double.
SIGNIFICANT_DIGITS = 17


def shortest_decimal(value: Column) -> Column:
    """Shortest fixed-point text that reads back as ``value``, with at least one fraction digit.

    The fewest significant digits that cast back to the same double are written
    out without an exponent: ``-43.0``, ``-22.9068``, ``0.0005``.  Only NULL gives
    NULL; NaN and infinities keep Spark's own text.
    """
    tries = [F.format_string(f"%.{digits - 1}e", value) for digits in range(1, SIGNIFICANT_DIGITS + 1)]
    text = F.coalesce(*[F.when(t.cast("double") == value, t) for t in tries], tries[-1])
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(F.substring_index(text, "e", 1), "[-.]", "")
    power = F.substring_index(text, "e", -1).cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    whole = F.rpad(F.substring(digits, F.lit(1), power + 1), power + 1, F.lit("0"))
    rest = F.substring(digits, power + 2, F.lit(SIGNIFICANT_DIGITS))
    large = F.concat(whole, F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest))
    finite = F.abs(value) < float("inf")
    return F.when(finite, F.concat(sign, F.when(power < 0, small).otherwise(large))).otherwise(value.cast("string"))


ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# Plain decimal number with '.' as the point: optional sign, optional exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def sheet_date(text: Column, formats: tuple[str, ...] = ("iso", "us")) -> Column:
    """A spreadsheet date cell: ``yyyy-MM-dd`` (optionally `` HH:mm:ss``) or ``M/d/yyyy``.

    ``formats`` lists the accepted forms in order of preference; ``"dmy"``
    reads ``d/M/yyyy`` instead of month first.  Unreadable text is NULL.
    """
    parsed = []
    for fmt in formats:
        if fmt == "iso":
            full = F.when(
                text.rlike(ISO_DATE_TIME),
                F.when(
                    F.length(text) == 10, F.try_to_date(text, "yyyy-MM-dd")
                ).otherwise(F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))),
            )
            parsed.append(full)
        elif fmt == "us":
            parsed.append(F.when(text.rlike(US_DATE), F.try_to_date(text, "M/d/yyyy")))
        elif fmt == "dmy":
            parsed.append(F.when(text.rlike(US_DATE), F.try_to_date(text, "d/M/yyyy")))
        else:
            raise ValueError(f"unknown date format {fmt!r}")
    return F.coalesce(*parsed)


def plain_decimal(text: Column) -> Column:
    """A price cell as a double when it is a plain decimal with '.', else NULL.

    The pattern is checked first: a bare cast would also accept ``NaN``,
    ``Infinity`` and a ``d`` suffix, and one NaN would poison a mean.  Numbers too
    large for a double are NULL for the same reason.
    """
    number = F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)
