"""Type conversions: lenient ones for silver, strict ones for the raw layer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import ColumnLike, _col, trim_spaces

# Accepted date spellings, each guarded by a full-match pattern so that the
# parser never sees partial or trailing text.
ISO_DATE = r"^\d{4}-\d{2}-\d{2}( ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?)?\z"
MONTH_FIRST_DATE = r"^\d{1,2}/\d{1,2}/\d{4}\z"
COMPACT_DATE = r"^\d{8}\z"
SLASHED_DATE = r"^\d{4}/\d{2}/\d{2}\z"

# A plain decimal numeral with '.' as the separator (no exponent, no grouping).
PLAIN_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"


def try_date(c: ColumnLike) -> Column:
    """Read trimmed text as a calendar date, or null.

    Accepts yyyy-MM-dd (optionally followed by a space and a time of day),
    M/d/yyyy (month first), yyyyMMdd and yyyy/MM/dd.  Impossible dates,
    'NULL', empty text and any other spelling give null.  Each accepted
    spelling is recognised by a full-match pattern and rearranged into
    year-month-day text, which Spark's native date cast then validates;
    that is cheaper per value than a pattern-based date parser.
    """
    s = trim_spaces(c)
    parts = F.split(s, "/")
    ymd = (
        F.when(s.rlike(ISO_DATE), F.substring(s, 1, 10))
        .when(s.rlike(MONTH_FIRST_DATE), F.concat_ws("-", parts.getItem(2), parts.getItem(0), parts.getItem(1)))
        .when(s.rlike(COMPACT_DATE), F.concat_ws("-", F.substring(s, 1, 4), F.substring(s, 5, 2), F.substring(s, 7, 2)))
        .when(s.rlike(SLASHED_DATE), F.translate(s, "/", "-"))
    )
    return ymd.try_cast(T.DateType())


def try_decimal(c: ColumnLike, precision: int = 18, scale: int = 2) -> Column:
    """Read trimmed text as a decimal rounded half away from zero, or null.

    Only plain numerals with '.' as separator are read; '3,50', 'free', an
    exponent or empty text give null, as does a value too large for the type.
    """
    s = trim_spaces(c)
    target = T.DecimalType(precision, scale)
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast(target)).otherwise(F.lit(None).cast(target))


def line_amount(quantity: ColumnLike, price: ColumnLike, discount: ColumnLike) -> Column:
    """Quantity x price x (1 - discount), exact, rounded half away from zero to cents.

    The discount is first taken to six decimal places.  The operand types are
    chosen so that the product (scale 8) fits in 38 digits, which keeps the
    multiplication exact before the single rounding step.  Null if any input
    is null; negative when the discount exceeds 1.
    """
    q = _col(quantity).cast(T.DecimalType(10, 0))
    p = _col(price).cast(T.DecimalType(18, 2))
    d = _col(discount).cast(T.DecimalType(12, 6))
    gross = (q * p).cast(T.DecimalType(24, 2))
    net = gross * (F.lit(1).cast(T.DecimalType(1, 0)) - d)
    return F.round(net, 2).cast(T.DecimalType(18, 2))


def check_width(c: ColumnLike, width: int, label: str) -> Column:
    """Pass text through, failing the job when it is longer than ``width``."""
    col = _col(c)
    # The byte length is known without scanning the text, and the character
    # count can only exceed the width when the byte length does.
    return F.when(
        (F.octet_length(col) > width) & (F.length(col) > width),
        F.raise_error(F.concat(F.lit(f"{label}: text longer than {width} characters: "), col)),
    ).otherwise(col)


def strict_cast(c: ColumnLike, dtype: T.DataType, label: str) -> Column:
    """Cast, failing the job when a non-null value does not convert.

    Independent of the session's ANSI setting: a value that would silently
    become null raises instead.
    """
    col = _col(c)
    converted = col.try_cast(dtype)
    return F.when(
        col.isNotNull() & converted.isNull(),
        F.raise_error(F.concat(F.lit(f"{label}: value does not fit {dtype.simpleString()}: "), col.cast("string"))),
    ).otherwise(converted)
