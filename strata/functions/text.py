"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnLike) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and no-break spaces stay."""
    return F.trim(_col(c), F.lit(" "))


def fold_case(c: ColumnLike) -> Column:
    """Text without trailing U+0020 spaces and in lower case; accents stay."""
    return F.lower(F.rtrim(_col(c), F.lit(" ")))


def blank_to_null(c: ColumnLike) -> Column:
    """Trimmed text, with empty text turned into null."""
    return F.nullif(trim_spaces(c), F.lit(""))


def is_blank(c: ColumnLike) -> Column:
    """True when the text is null, empty or only spaces (never null itself)."""
    return blank_to_null(c).isNull()


def concat_text(*cols: ColumnLike) -> Column:
    """Concatenate, reading null as empty text."""
    return F.concat_ws("", *[_col(c) for c in cols])


def digits_only(c: ColumnLike) -> Column:
    """Keep only the ASCII digits of a text value."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")
