"""Toxic spans by a linear-chain conditional random field, and document scores from its marginals.

Tokens are runs of letters, described by the word and its beginnings of four to six bytes, so that endings do not
matter. Only documents have labels. A token of a toxic document counts as toxic if one of its features is far more
frequent in toxic documents than chance allows (log-likelihood ratio G2 of at least 30); these tokens train the
field. Forward-backward gives each token's probability in its context. A document's score is a logistic function
of its largest probability, their sum and its length, and tokens of probability 0.5 or more are the offending spans.

A chain is a run of up to 64 tokens of one document, and begins and ends outside a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetpulse.llm.labelled import HELD_OUT, TRAIN_TEXTS, adam, labelled_sample, sigmoid
from streetpulse.llm.words import runs, span_hashes, text_slices

CHAIN = 64
BUCKETS = 1 << 18
BEGINNINGS = (4, 5, 6)
LEAST_G2 = 30
THRESHOLD = 0.5
STEPS = 150
#: Of the chains without a toxic token one in so many is learned from, and counts as often.
CLEAN_SHARE = 8

_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


class Tokens:
    """Letter runs of many texts: their places, features and chains."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        low = _FOLD[data]
        if len(data) > 1:  # Latin capitals beyond ASCII, C3 80 to C3 9E
            low[1:][(data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)] += 32
        self.starts, self.ends = runs(_LETTER[data], bounds)
        self.first = np.searchsorted(self.starts, bounds)
        hashes = [span_hashes(low, self.starts, np.minimum(self.ends, self.starts + k)) for k in (*BEGINNINGS, 1 << 40)]
        self.features = np.stack([(h % np.uint64(BUCKETS)).astype(np.int32) for h in hashes], 1)
        counts = np.diff(self.first)
        chains = -(-counts // CHAIN)
        place = np.arange(len(self.starts)) - np.repeat(self.first[:-1], counts)
        self.chain = np.repeat(np.cumsum(chains) - chains, counts) + place // CHAIN
        self.at = place % CHAIN
        self.chains = int(chains.sum())
        self.doc = np.repeat(np.arange(len(counts)), counts)


def forward_backward(emission: np.ndarray, lengths: np.ndarray, moves: np.ndarray,
                     weight: np.ndarray | float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Probability of a toxic tag at each place of each chain, and the expected moves between tags in all chains.

    `emission` is (place, chain), the score of the toxic tag; `moves` (from, to) are scores, tag 1 is toxic.
    A chain's moves count `weight` times.
    """
    m, (n, chains) = np.exp(moves), emission.shape
    e = np.exp(np.clip(emission, -30, 30))
    inside = np.arange(n)[:, None] < lengths
    ahead, back = np.empty((n, 2, chains)), np.empty((n, 2, chains))
    a0, a1 = np.ones(chains), np.zeros(chains)
    for t in range(n):
        b0, b1 = a0 * m[0, 0] + a1 * m[1, 0], (a0 * m[0, 1] + a1 * m[1, 1]) * e[t]
        total = b0 + b1
        a0, a1 = b0 / total, b1 / total
        ahead[t] = a0, a1
    b0, b1 = np.full(chains, m[0, 0]), np.full(chains, m[1, 0])
    for t in range(n - 1, -1, -1):
        back[t] = b0, b1
        c0, c1 = m[0, 0] * b0 + m[0, 1] * e[t] * b1, m[1, 0] * b0 + m[1, 1] * e[t] * b1
        total = c0 + c1
        b0 = np.where(inside[t], c0 / total, m[0, 0])
        b1 = np.where(inside[t], c1 / total, m[1, 0])
    both = ahead * back
    p = both[:, 1] / both.sum(1) * inside
    expected = np.zeros((2, 2))
    if n > 1:
        pair = np.array([[ahead[:-1, i] * m[i, j] * back[1:, j] * (e[1:] if j else 1) for j in (0, 1)] for i in (0, 1)])
        expected = (pair / pair.sum((0, 1)) * inside[1:] * weight).sum((2, 3))
    return p, expected


class SpanTagger:
    """Feature weights, tag moves and document weights."""

    def __init__(self):
        self.p = {"features": np.zeros(BUCKETS), "bias": np.full(1, -3.0), "moves": np.zeros((2, 2))}
        self.document = {"w": np.zeros(3), "b": np.zeros(1)}

    def _grid(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.bincount(tokens.chain, minlength=tokens.chains)
        grid = np.full((int(lengths.max(initial=0)), tokens.chains), -30.0)
        grid[tokens.at, tokens.chain] = self.p["features"][tokens.features].sum(1) + self.p["bias"]
        return grid, lengths

    def probabilities(self, tokens: Tokens) -> np.ndarray:
        if not len(tokens.starts):
            return np.zeros(0)
        return forward_backward(*self._grid(tokens), self.p["moves"])[0][tokens.at, tokens.chain]

    def train(self, tokens: Tokens, tags: np.ndarray, weight: np.ndarray) -> None:
        """Learn from tagged tokens; each chain counts `weight` times."""
        moves, of_token = np.zeros((2, 2)), weight[tokens.chain]
        next_ = np.flatnonzero(tokens.chain[1:] == tokens.chain[:-1])
        np.add.at(moves, (tags[next_], tags[next_ + 1]), of_token[next_])

        def gradient(_: int) -> dict[str, np.ndarray]:
            p, expected = forward_backward(*self._grid(tokens), self.p["moves"], weight)
            wrong = (p[tokens.at, tokens.chain] - tags) * of_token
            each = np.repeat(wrong, tokens.features.shape[1])
            return {"features": np.bincount(tokens.features.ravel(), each, BUCKETS) + 0.01 * self.p["features"],
                    "bias": np.array([wrong.sum()]), "moves": expected - moves + 0.01 * self.p["moves"]}

        adam(self.p, gradient, STEPS, rate=0.1)

    def describe(self, tokens: Tokens, p: np.ndarray) -> np.ndarray:
        """Per document: largest probability, log of one plus their sum, log of one plus the number of tokens."""
        n = len(tokens.first) - 1
        largest = np.zeros(n)
        np.maximum.at(largest, tokens.doc, p)
        return np.column_stack([largest, np.log1p(np.bincount(tokens.doc, p, n)), np.log1p(np.diff(tokens.first)) / 10])

    def scores(self, described: np.ndarray) -> np.ndarray:
        return sigmoid(described @ self.document["w"] + self.document["b"])


def _telling(sets: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Features that far more toxic documents have than chance allows."""
    n = np.array([(labels == k).sum() for k in (0, 1)], dtype=float)
    have = np.zeros((2, BUCKETS))
    for s, k in zip(sets, labels):
        have[k, s] += 1
    total, g2 = have.sum(0), np.zeros(BUCKETS)
    for k in (0, 1):
        for seen, expected in ((have[k], total * n[k] / n.sum()), (n[k] - have[k], (n.sum() - total) * n[k] / n.sum())):
            g2 += 2 * np.where(seen > 0, seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9)), 0)
    return (g2 >= LEAST_G2) & (have[1] / n[1] > 5 * have[0] / n[0])


def fit(texts: pa.Table, labels: np.ndarray, clean_share: int = CLEAN_SHARE) -> SpanTagger | float:
    """A trained tagger; without both labels, the constant score that fits: their mean, or 0 for no label.

    One in `clean_share` chains without a toxic token is learned from, and counts that many times.
    """
    if len(set(labels.tolist())) < 2:
        return float(labels.mean()) if len(labels) else 0.0
    parts = [Tokens(data, bounds) for _, data, bounds in text_slices(texts.to_batches())]
    telling = _telling([np.unique(t.features[a:b]) for t in parts for a, b in zip(t.first[:-1], t.first[1:])], labels)
    features, chains, ats, tags, weights, n, done = [], [], [], [], [], 0, 0
    for t in parts:
        toxic = telling[t.features].any(1) & (labels[done + t.doc] == 1)
        done += len(t.first) - 1
        use, weight = np.arange(t.chains) % clean_share == 0, np.full(t.chains, float(clean_share))
        use[t.chain[toxic]], weight[t.chain[toxic]] = True, 1.0
        keep = use[t.chain]
        features.append(t.features[keep])
        chains.append(n + (np.cumsum(use) - 1)[t.chain[keep]])
        ats.append(t.at[keep])
        tags.append(toxic[keep])
        weights.append(weight[use])
        n += int(use.sum())
    sample = object.__new__(Tokens)
    sample.features, sample.chain, sample.at = map(np.concatenate, (features, chains, ats))
    sample.chains = n
    tagger = SpanTagger()
    tagger.train(sample, np.concatenate(tags).astype(np.int64), np.concatenate(weights))
    x = np.concatenate([tagger.describe(t, tagger.probabilities(t)) for t in parts])

    def gradient(_: int) -> dict[str, np.ndarray]:
        d = (tagger.scores(x) - labels) / len(labels)
        return {"w": x.T @ d + 1e-4 * tagger.document["w"], "b": np.array([d.sum()])}

    adam(tagger.document, gradient, 1500, rate=0.05)
    return tagger


def _tag(batches: Iterator[pa.RecordBatch], tagger: SpanTagger | float) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for rows, data, bounds in text_slices(batches):
        spans = [[] for _ in range(rows.num_rows)]
        if isinstance(tagger, float):
            score = np.full(rows.num_rows, tagger)
        else:
            tokens = Tokens(data, bounds)
            p = tagger.probabilities(tokens)
            score = tagger.scores(tagger.describe(tokens, p))
            toxic = np.flatnonzero(p >= THRESHOLD)
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            for i in toxic:
                base = chars[bounds[tokens.doc[i]]]
                spans[tokens.doc[i]].append({"start": int(chars[tokens.starts[i]] - base), "end": int(chars[tokens.ends[i]] - base)})
        yield pa.record_batch([rows.column("doc_id"), pa.array(score, pa.float64()), pa.array(spans, kind)],
                              names=["doc_id", "score", "spans"])


def toxic_spans(docs: DataFrame, labels: DataFrame, limit: int = TRAIN_TEXTS) -> DataFrame:
    """doc_id, score from 0 to 1 and offending spans (start and end in characters, end exclusive) of every document.

    At most `limit` labelled texts outside the held-out fold are learned from; `labels` has doc_id and toxic. Scores
    use the text alone. A null or empty text has no spans and the score of no tokens; repeated rows get equal results.
    """
    tagger = fit(*labelled_sample(docs, labels, "toxic", limit))
    return docs.select("doc_id", "text").mapInArrow(
        partial(_tag, tagger=tagger), "doc_id long, score double, spans array<struct<start:long,end:long>>")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score, prediction and offending spans of every document."""
    scored = toxic_spans(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                         spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return scored.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans")
