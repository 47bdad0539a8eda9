"""Packing columns into vectors and unpacking them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assemble(df: DataFrame, columns: Sequence[str], out: str = "features", keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus the named columns as one ``array<double>``."""
    return df.select(*keep, F.array(*[F.col(c).cast("double") for c in columns]).alias(out))


def flatten_wide(df: DataFrame, names: Sequence[str], col: str = "features", keep: Sequence[str] = ()) -> DataFrame:
    """The vector as one double column per name."""
    return df.select(*keep, *[F.col(col)[i].alias(n) for i, n in enumerate(names)])


def flatten_long(df: DataFrame, names: Sequence[str], col: str = "features", keep: Sequence[str] = ("record_id",)) -> DataFrame:
    """One row per element: ``keep`` columns, pos, feature (its name) and value."""
    names_arr = F.array(*[F.lit(n) for n in names])
    return df.select(*keep, F.posexplode(col).alias("pos", "value")).select(
        *keep, F.col("pos").cast("int").alias("pos"), names_arr[F.col("pos")].alias("feature"), "value")
