"""Bounded samples of labelled texts, to fit classifiers on."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_labelled(docs: DataFrame, labels: DataFrame, label: str, rows: int, text_col: str = "text") -> pd.DataFrame:
    """About ``rows`` whole texts of each label at most, as text, y (0 or 1) and weight.

    The weight is how many labelled texts each stands for. Rows are drawn by
    a hash of their id; null labels, ids and texts are passed over, and of
    rows with the same id one is taken.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("y")).where("doc_id IS NOT NULL AND y IN (0, 1)")
    counts = dict(known.groupBy("y").count().collect())
    share = F.lit(1.0)
    for y, n in counts.items():
        share = F.when(F.col("y") == y, min(1.0, rows / n)).otherwise(share)
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(label)), F.lit(1 << 30)) < share * (1 << 30)
    chosen = known.where(drawn)  # about `rows` of each label, so small enough to broadcast
    texts = docs.select("doc_id", F.col(text_col).alias("text")).where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    found = texts.groupBy("doc_id").agg(F.min("text").alias("text"), F.max("y").alias("y")).toPandas().sort_values("doc_id")
    found["weight"] = found["y"].map({y: max(1.0, n / rows) for y, n in counts.items()})
    return found[["text", "y", "weight"]].reset_index(drop=True)


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-5) -> tuple[float, float]:
    """Slope and offset that turn a raw score into the probability of label 1."""
    a = np.zeros(2)
    design = np.stack([x, np.ones(len(x))], 1)
    weight = weight / weight.sum()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ a, -30, 30)))
        slope = design.T @ (weight * (p - y)) + ridge * a
        bend = (design * (weight * p * (1 - p))[:, None]).T @ design + ridge * np.eye(2)
        step = np.linalg.solve(bend, slope)
        a -= step * min(1.0, 4 / max(1e-9, np.abs(step).max()))
    return float(a[0]), float(a[1])


def probability(raw: np.ndarray, slope: float, offset: float) -> np.ndarray:
    """The fitted probability of each raw score."""
    return 1 / (1 + np.exp(-np.clip(slope * raw + offset, -30, 30)))
