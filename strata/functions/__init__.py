"""Column expressions used by the cleaning and modelling layers.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from strata.functions.convert import (
    line_amount,
    strict_cast,
    try_date,
    try_decimal,
    check_width,
)
from strata.functions.text import blank_to_null, concat_text, digits_only, fold_case, is_blank, trim_spaces

__all__ = [
    "blank_to_null",
    "check_width",
    "concat_text",
    "digits_only",
    "fold_case",
    "is_blank",
    "line_amount",
    "strict_cast",
    "trim_spaces",
    "try_date",
    "try_decimal",
]
