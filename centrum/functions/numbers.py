"""Reading numbers from raw text cells.

A cell is a valid number when, trimmed of white space, it is a plain or
exponent-form decimal that converts to a finite double.  ``NA``, ``NaN``,
``Infinity``, hexadecimal floats, type suffixes (``845d``) and other text are
invalid, even where a plain cast would accept them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed around cells: space, tab, line feed, carriage return,
# form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"

# Decimal number, plain or exponent form, optional sign.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Characters a valid cell may hold.  Over this alphabet the cast's decimal
# grammar is exactly NUMBER_PATTERN (no NaN, Infinity, hex or type suffix can
# be spelled), so a character check plus the cast replaces the regex at about
# half the cost per cell.
NUMBER_CHARS = "0123456789+-.eE" + WHITESPACE

_INF = float("inf")


def strip_ws(c: Column | str) -> Column:
    """Trim white space (see ``WHITESPACE``) from both ends."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(WHITESPACE))


def parse_finite(c: Column | str) -> Column:
    """The cell as a double if it is a valid number, else null."""
    col = F.col(c) if isinstance(c, str) else c
    v = F.when(F.btrim(col, F.lit(NUMBER_CHARS)) == "", col.try_cast("double"))
    return F.when(F.abs(v) < F.lit(_INF), v)


def cell_status(c: Column | str) -> Column:
    """Classify a raw cell as 'valid', 'null', 'blank' or 'text'."""
    col = F.col(c) if isinstance(c, str) else c
    return (
        F.when(col.isNull(), F.lit("null"))
        .when(strip_ws(col) == "", F.lit("blank"))
        .when(parse_finite(col).isNotNull(), F.lit("valid"))
        .otherwise(F.lit("text"))
    )
