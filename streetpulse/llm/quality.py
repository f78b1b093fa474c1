"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages of up to 64 words; only the document has a label. Every passage is described by
its mix of characters and words and encoded to 32 values h. Gated attention weighs the passages,

    weight ~ exp(w . (tanh(V h) * sigmoid(U h))),

and the weighted sum of their codes gives the document's score, so that a few bad passages can decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetpulse.llm.labelled import HELD_OUT, TRAIN_TEXTS, adam, labelled_sample, sigmoid
from streetpulse.llm.words import SPACE, mix, runs, span_hashes, text_slices

PASSAGE_WORDS = 64
THRESHOLD = 0.3
PAIRS = 128
CODE, GATE = 32, 16
EPOCHS, BATCH = 30, 256

#: Character classes: upper case, lower case, digits, beyond ASCII, line ends, and each sign by itself.
_CLASS = np.full(256, 5, dtype=np.int64)
_CLASS[65:91], _CLASS[97:123], _CLASS[48:58], _CLASS[128:], _CLASS[10] = 0, 1, 2, 3, 4
_SIGNS = [b for b in range(33, 127) if not chr(b).isalnum()]
_CLASS[_SIGNS] = 6 + np.arange(len(_SIGNS))
_CLASSES = 6 + len(_SIGNS)


def passages(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row of features per passage, and the index of each text's first passage. Every text has at least one."""
    starts, ends = runs(~SPACE[data], bounds)
    first = np.searchsorted(starts, bounds)
    counts = np.maximum(1, -(-np.diff(first) // PASSAGE_WORDS))
    begin = np.concatenate([[0], np.cumsum(counts)])
    word = np.arange(len(starts)) - np.repeat(first[:-1], np.diff(first))
    of_word = np.repeat(begin[:-1], np.diff(first)) + word // PASSAGE_WORDS
    n = int(begin[-1])
    words = np.maximum(1, np.bincount(of_word, minlength=n))
    # A passage's characters reach from its first word to the next passage; white space before a text's first word
    # belongs to its first passage.
    cuts = np.zeros(len(data), dtype=np.int64)
    inner = starts[(word % PASSAGE_WORDS == 0) & (word > 0)]
    np.add.at(cuts, inner, 1)
    np.add.at(cuts, bounds[1:-1][bounds[1:-1] < len(data)], 1)
    empty = np.diff(bounds) == 0
    of_byte = np.cumsum(cuts)
    if empty.any():  # an empty text has a passage but no characters
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        of_byte = begin[text] + of_byte - of_byte[np.minimum(bounds[text], len(data) - 1)]
    size = np.maximum(1, np.bincount(of_byte, minlength=n))[:, None]
    classes = np.bincount(of_byte * _CLASSES + _CLASS[data], minlength=n * _CLASSES).reshape(n, _CLASSES) / size
    kind = _CLASS[data]
    pair = mix((kind[:-1] * _CLASSES + kind[1:]).astype(np.uint64)) % np.uint64(PAIRS) if len(data) > 1 else np.zeros(0, np.uint64)
    pairs = np.bincount(of_byte[:-1] * PAIRS + pair.astype(np.int64), minlength=n * PAIRS).reshape(n, PAIRS) / size
    hashes = span_hashes(data, starts, ends)
    same = np.zeros(len(hashes))
    same[1:] = hashes[1:] == hashes[:-1]
    distinct = np.unique(np.stack([of_word.astype(np.uint64), hashes], 1).view("u8,u8"))["f0"] if len(hashes) else of_word
    shares = [np.bincount(of_word, x, n) / words for x in (same, (ends - starts) / 10, ends - starts == 1)]
    shares += [np.bincount(distinct.astype(np.int64), minlength=n) / words, words / PASSAGE_WORDS]
    return np.sqrt(np.column_stack([classes, pairs, *shares])), begin


class AttentionModel:
    """Passage encoder, gated attention and document score."""

    def __init__(self, features: int, seed: int = 7):
        draw = np.random.default_rng(seed)
        weights = lambda *shape: draw.normal(0, shape[0] ** -0.5, shape)
        self.p = {"E": weights(features, CODE), "e": np.zeros(CODE), "V": weights(CODE, GATE), "U": weights(CODE, GATE),
                  "w": weights(GATE), "o": weights(CODE), "b": np.zeros(1)}

    def forward(self, x: np.ndarray, begin: np.ndarray) -> dict[str, np.ndarray]:
        p, counts = self.p, np.diff(begin)
        h = np.tanh(x @ p["E"] + p["e"])
        t, g = np.tanh(h @ p["V"]), sigmoid(h @ p["U"])
        s = (t * g) @ p["w"]
        s = np.exp(s - np.repeat(np.maximum.reduceat(s, begin[:-1]), counts))
        a = s / np.repeat(np.add.reduceat(s, begin[:-1]), counts)
        z = np.add.reduceat(a[:, None] * h, begin[:-1])
        return {"h": h, "t": t, "g": g, "a": a, "z": z, "score": sigmoid(z @ p["o"] + p["b"])}

    def gradient(self, x: np.ndarray, begin: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        p, f, counts = self.p, self.forward(x, begin), np.diff(begin)
        h, t, g, a = (f[k] for k in "htga")
        d = (f["score"] - label) / len(label)
        dz = np.repeat(d[:, None] * p["o"], counts, axis=0)
        da = (dz * h).sum(1)
        ds = a * (da - np.repeat(np.add.reduceat(a * da, begin[:-1]), counts))
        dt, dg = ds[:, None] * p["w"] * g * (1 - t * t), ds[:, None] * p["w"] * t * g * (1 - g)
        dh = (a[:, None] * dz + dt @ p["V"].T + dg @ p["U"].T) * (1 - h * h)
        out = {"E": x.T @ dh, "e": dh.sum(0), "V": h.T @ dt, "U": h.T @ dg, "w": (t * g).T @ ds,
               "o": f["z"].T @ d, "b": np.array([d.sum()])}
        return {k: v + 1e-5 * p[k] for k, v in out.items()}


def fit(texts: pa.Table, labels: np.ndarray) -> AttentionModel | float:
    """A trained model; without both labels, the constant score that fits: their mean, or 0.5 for no label."""
    if len(set(labels.tolist())) < 2:
        return float(labels.mean()) if len(labels) else 0.5
    bags = []
    for _, data, bounds in text_slices(texts.to_batches()):
        x, begin = passages(data, bounds)
        bags += [x[a:b].astype(np.float32) for a, b in zip(begin[:-1], begin[1:])]
    model, draw = AttentionModel(bags[0].shape[1]), np.random.default_rng(11)
    steps = -(-len(bags) // BATCH)
    order = []

    def gradient(_: int) -> dict[str, np.ndarray]:
        nonlocal order
        if not len(order):
            order = draw.permutation(len(bags))
        batch, order = order[:BATCH], order[BATCH:]
        begin = np.concatenate([[0], np.cumsum([len(bags[i]) for i in batch])])
        return model.gradient(np.concatenate([bags[i] for i in batch]), begin, labels[batch])

    adam(model.p, gradient, max(300, EPOCHS * steps), rate=0.005)
    return model


def _score(batches: Iterator[pa.RecordBatch], model: AttentionModel | float, column: str) -> Iterator[pa.RecordBatch]:
    for rows, data, bounds in text_slices(batches):
        score = np.full(rows.num_rows, model) if isinstance(model, float) else model.forward(*passages(data, bounds))["score"]
        yield pa.record_batch([*rows.columns, pa.array(score, pa.float64())], names=[*rows.schema.names, column])


def with_quality(docs: DataFrame, labels: DataFrame, limit: int = TRAIN_TEXTS, column: str = "quality_score") -> DataFrame:
    """`docs` with a score from 0 to 1 in `column`, which replaces one of that name. It is learned from `labels` (doc_id, quality); higher is better.

    At most `limit` labelled texts outside the held-out fold are learned from. Scores use the text alone. A null or
    empty text is scored as one empty passage; repeated rows get equal scores.
    """
    model = fit(*labelled_sample(docs, labels, "quality", limit))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.drop(column).schema)
    return docs.drop(column).mapInArrow(partial(_score, model=model, column=column), f"{schema}, `{column}` double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and prediction of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    scored = with_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return scored.select("doc_id", F.expr(HELD_OUT).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"))
