"""Current version of each flight record.

Records are delivered more than once: exact copies (same ``record_id`` and
``loaded_at``) and later corrections (same ``record_id``, later
``loaded_at``).  The current version is the row with the latest
``loaded_at``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_versions(
    deliveries: DataFrame,
    columns: Sequence[str] | None = None,
    key: str = "record_id",
    version: str = "loaded_at",
) -> DataFrame:
    """One row per ``key``: the delivery with the greatest ``version``.

    Implemented as ``max(struct(version, ...))`` per key, an aggregate with a
    map-side partial step: copies and older versions collapse before the
    shuffle, so a record delivered millions of times costs one row per map
    task, not a hot reduce task.  Rows equal in key and version are copies,
    so ties never choose between different data.  Pass ``columns`` to carry
    only the columns a caller needs (the result has ``key``, ``version`` and
    those columns, in that order).
    """
    if columns is None:
        columns = [c for c in deliveries.columns if c not in (key, version)]
    payload = [c for c in columns if c not in (key, version)]
    latest = F.max(F.struct(F.col(version).alias(version), *[F.col(c) for c in payload])).alias("_v")
    return deliveries.groupBy(key).agg(latest).select(key, *[f"_v.{c}" for c in (version, *payload)])
