"""Splitting text into lines and tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_on_spaces(c: Column | str) -> Column:
    """Tokens of a line split on the space character U+0020 only.

    Empty tokens before and between spaces are kept and trailing empty tokens
    are dropped, so an empty line gives one empty token and a line of spaces
    gives none.  Tabs, no-break spaces and carriage returns stay inside
    tokens.  ``rtrim`` strips only U+0020, which is exactly what dropping the
    trailing empty tokens means.
    """
    col = F.col(c) if isinstance(c, str) else c
    trimmed = F.rtrim(col)
    return (
        F.when(col == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def split_lines(c: Column | str) -> Column:
    """Lines of a text split at line feeds, as a text file reader sees them.

    A line feed at the very end does not start another line, carriage
    returns stay in the lines, an empty text has no lines and null gives null.
    """
    col = F.col(c) if isinstance(c, str) else c
    body = F.regexp_replace(col, "\n\\z", "")
    return F.when(col == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))
