"""Labelled texts to learn from, and a small Adam optimiser for models trained with NumPy."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most texts that a model is fitted on; they are brought to the driver (some 30 MB at 3 KB a text).
TRAIN_TEXTS = 8_000
#: One document in five, by the crc32 of its id, is never learned from.
HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 0"


def labelled_sample(docs: DataFrame, labels: DataFrame, column: str, limit: int = TRAIN_TEXTS) -> tuple[pa.Table, np.ndarray]:
    """Up to `limit` whole texts outside the held-out fold, chosen by a hash of doc_id, and their labels.

    `labels` has doc_id and `column`; only 0 and 1 count as labels, and of several for a document the larger.
    """
    chosen = labels.where(f"{column} in (0, 1) and not {HELD_OUT}") \
        .groupBy("doc_id").agg(F.max(column).cast("int").alias("label")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    table = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id") \
        .select("doc_id", "text", "label").toArrow().sort_by("doc_id")
    return table.select(["text"]), table.column("label").to_numpy()


def adam(parameters: dict[str, np.ndarray], gradient: Callable[[int], dict[str, np.ndarray]], steps: int,
         rate: float = 0.01) -> None:
    """Minimise in place; `gradient(step)` gives the gradient at the current parameters."""
    mean = {k: np.zeros_like(v) for k, v in parameters.items()}
    square = {k: np.zeros_like(v) for k, v in parameters.items()}
    for step in range(1, steps + 1):
        for k, g in gradient(step).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.001 * (g * g - square[k])
            parameters[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))
