"""Text forms of doubles and vectors.

``cast(double as string)`` prints the shortest digits that read back to the
same double (``0.1``, ``1.0``, ``1.0E-5``), so every written value
round-trips exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_text(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def vector_text(c: Column | str, sep: str = ",") -> Column:
    """Values of an ``array<double>`` joined by ``sep``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.array_join(col.cast("array<string>"), sep)
