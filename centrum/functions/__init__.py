"""Column expressions shared by the operators.  All are built-in Spark SQL
functions, so they run inside whole-stage code generation."""

from centrum.functions.numbers import (
    WHITESPACE,
    NUMBER_PATTERN,
    strip_ws,
    parse_finite,
    cell_status,
)
from centrum.functions.text import split_on_spaces, split_lines
from centrum.functions.vectors import double_text, vector_text

__all__ = [
    "WHITESPACE",
    "NUMBER_PATTERN",
    "strip_ws",
    "parse_finite",
    "cell_status",
    "split_on_spaces",
    "split_lines",
    "double_text",
    "vector_text",
]
