"""Parsing of free-form sheet cells into dates, numbers and money.

Each parser checks the shape of the text with a regular expression before it
converts, because Spark's casts accept more than a sheet reader does (``1d``,
``0x1p3``, ``44562`` as a year) and ANSI casts raise instead of giving null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.text import is_missing

ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"
US_DATE = r"^\d{1,2}/\d{1,2}/\d{4}\z"
NUMBER = r"^ *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"  # only spaces may surround a number

INT_MAX = 2147483647
INT_MIN = -2147483648
MONEY_LIMIT = 10**16


def _iso_date(col: Column) -> Column:
    return F.try_to_date(col, "yyyy-MM-dd")


def _iso_datetime_ok(col: Column) -> Column:
    normalized = F.regexp_replace(col, "T", " ")
    return F.try_to_timestamp(normalized, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()


def date_notation(col: Column) -> Column:
    """Which notation a Date cell uses: missing, iso_date, iso_datetime, us_date or unreadable."""
    iso_day = _iso_date(F.substring(col, 1, 10))
    return (
        F.when(is_missing(col), F.lit("missing"))
        .when(col.rlike(ISO_DATE) & iso_day.isNotNull(), F.lit("iso_date"))
        .when(
            col.rlike(ISO_DATETIME) & iso_day.isNotNull() & _iso_datetime_ok(col),
            F.lit("iso_datetime"),
        )
        .when(
            col.rlike(US_DATE) & F.try_to_date(col, "M/d/yyyy").isNotNull(),
            F.lit("us_date"),
        )
        .otherwise(F.lit("unreadable"))
    )


def parse_date(col: Column, formats: Sequence[str] = ()) -> Column:
    """Calendar date of a Date cell, or null when it is missing or unreadable.

    Accepts ``yyyy-MM-dd`` optionally followed by `` HH:mm:ss`` or ``THH:mm:ss``
    (the time is dropped, no zone shift) and ``M/d/yyyy``.  Agrees with
    ``date_notation``: a date comes out exactly when the notation is
    ``iso_date``, ``iso_datetime`` or ``us_date``; each shape test runs once.
    Cells that none of these reads are tried with the Spark date patterns ``formats``,
    in order, so ``3/4/2025`` stays the fourth of March whatever they are.
    """
    iso_day = _iso_date(F.substring(col, 1, 10))
    known = (
        F.when(col.rlike(ISO_DATE), iso_day)
        .when(col.rlike(ISO_DATETIME), F.when(_iso_datetime_ok(col), iso_day))
        .when(col.rlike(US_DATE), F.try_to_date(col, "M/d/yyyy"))
        .otherwise(F.lit(None).cast(T.DateType()))
    )
    return F.coalesce(known, *[F.try_to_date(col, f) for f in formats]) if formats else known


def is_number_text(col: Column) -> Column:
    """True when the cell is a plain decimal number: sign, digits, fraction, exponent."""
    return ~is_missing(col) & col.rlike(NUMBER)


def number_text(col: Column) -> Column:
    """The trimmed cell when it is a plain number, else null.

    Every numeric parser below derives from this one shape test, so a job that
    needs several readings of one cell (value, fraction test, range test) can
    project it once and run the regular expression once per cell.  Missing
    tokens, empty and null cells never match the pattern.
    """
    return F.when(col.rlike(NUMBER), F.trim(col))


def double_of(text: Column) -> Column:
    """A ``number_text`` column as a double."""
    return text.try_cast(T.DoubleType())


def fractional_of(text: Column) -> Column:
    """True when a ``number_text`` column has a non-zero fractional part; false when null.

    Decided from the digits and the exponent, so no value is too large or too
    small to tell: ``1e22`` is whole, ``1e-19`` is not.
    """
    digits = F.translate(F.regexp_extract(text, r"^[+-]?([\d.]+)", 1), ".", "")
    significant = F.rtrim(digits, F.lit("0"))
    decimals = F.length(F.regexp_extract(text, r"\.(\d*)", 1)) - (F.length(digits) - F.length(significant))
    exponent = F.regexp_extract(text, r"[eE](.+)", 1).try_cast(T.DoubleType())
    fractional = F.when(text.rlike("[eE]"), (significant != "") & (exponent < decimals)).otherwise(
        text.rlike(r"\.\d*[1-9]")
    )
    return F.coalesce(fractional, F.lit(False))


def whole_of(text: Column) -> Column:
    """A ``number_text`` column as a bigint when it is a whole number, else null."""
    return F.when(~fractional_of(text), text.try_cast(T.DecimalType(38, 0)).try_cast(T.LongType()))


def money_of(text: Column, precision: int = 18) -> Column:
    """A ``number_text`` column rounded half away from zero to cents; null when it does not fit."""
    return text.try_cast(T.DecimalType(38, 2)).try_cast(T.DecimalType(precision, 2))


def out_of_range_of(text: Column) -> Column:
    """True when a ``number_text`` column rounds to 10^16 or more in magnitude; false when null."""
    exact = text.try_cast(T.DecimalType(38, 2))
    return F.when(text.isNull(), F.lit(False)).when(exact.isNull(), F.lit(True)).otherwise(
        F.abs(exact) >= F.lit(MONEY_LIMIT)
    )


def parse_double(col: Column) -> Column:
    """The cell as a double, null unless it is a plain number."""
    return double_of(number_text(col))


def is_fractional(col: Column) -> Column:
    """True when the cell is a number with a non-zero fractional part."""
    return fractional_of(number_text(col))


def parse_whole(col: Column) -> Column:
    """The cell as a bigint when it is a whole number, else null."""
    return whole_of(number_text(col))


def parse_money(col: Column, precision: int = 18) -> Column:
    """The cell rounded half away from zero to cents, as decimal(precision, 2).

    Rounding happens on the exact decimal text, so ``1.005`` gives ``1.01`` and
    ``-0.004`` gives ``0.00``.  Values that do not fit give null.
    """
    return money_of(number_text(col), precision)


def money_out_of_range(col: Column) -> Column:
    """True when a number cell rounds to 10^16 or more in magnitude."""
    return out_of_range_of(number_text(col))


def to_money(col: Column, precision: int = 18) -> Column:
    """Round a numeric column to cents, half away from zero; overflow raises under ANSI."""
    return col.cast(T.DecimalType(precision, 2))


def date_only(col: Column) -> Column:
    """Drop the time of day of a timestamp without any zone shift."""
    return col.cast(T.TimestampNTZType()).cast(T.DateType())
