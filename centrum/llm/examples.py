"""Labelled examples for the classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, at_most: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(text, label) of about ``at_most`` labelled documents, drawn by a hash of the id.

    Rows without an id, a text or a label are left out.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label).isNotNull()).select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label"))
    share = min(1.0, at_most / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    # The draw is bounded by at_most, so it can travel to the texts instead of the texts to it.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    return texts.join(F.broadcast(drawn), "id").select("text", "label")


def fit_logistic(x, y, prior, strength: float = 1.0):
    """Weights of a logistic regression with a constant in front, drawn towards ``prior``."""
    import numpy as np

    x, prior = np.c_[np.ones(len(x)), x], np.asarray(prior, float)
    w = prior.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + strength * np.eye(len(w)), x.T @ (y - p) - strength * (w - prior))
        w += step * min(1.0, 2 / max(1e-9, np.abs(step).max()))
    return w
