"""Language-model scores from the corpus itself: a word bigram model as a weighted backoff automaton.

Each word is a state. A bigram seen in training is an arc from the first word's state to the second's; a
failure arc leads from every state to the root, which holds the smoothed word probabilities. With weight w of the
bigrams, c counts and p(word) = (c(word) + 0.1) / (N + 0.1 (V + 1)):

    arc      log10(w * c(state, word) / c(state) + (1 - w) * p(word))
    failure  log10(1 - w), then log10 p(word) at the root

The weight is the one of WEIGHTS that makes the training texts likeliest, each occurrence being left out of its
own count.

The automaton grows with the corpus and is never held as a whole. Texts are packed into blocks of some 4 MB. A
block asks for the counts of its own distinct words and bigrams, split by hash into requests; all requests of
one hash range meet in one group, which adds them up and answers each block. A block then builds the part of
the automaton that its texts can reach, and reads every text from left to right.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetpulse.llm.words import SLICE_BYTES, mix, text_slices, word_hashes
from streetpulse.session import scratch_path

BLOCK_BYTES = 4 << 20
WEIGHTS = (0.01, 0.03, 0.1, 0.2, 0.35, 0.5, 0.7)
FOLDS = 10
END, START = np.uint64(0x454E44), np.uint64(0x5354415254)

_BLOCK = "block string, doc_ids binary, held_out binary, bounds binary, size long, texts binary"
_REQUEST = "block string, part long, words binary, word_counts binary, pairs binary, pair_counts binary"
_ANSWER = "block string, part long, word_totals binary, pair_totals binary, tokens long, distinct long"
_SCORE = ("doc_id long, held_out boolean, n_tokens long, n_known long, known_logs double, "
          "scores array<double>, left_out array<double>")


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of whole texts, compressed."""
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    for k, (rows, data, bounds) in enumerate(text_slices(batches, slice_bytes=BLOCK_BYTES)):
        yield pa.record_batch(
            [pa.array([f"{part}-{k}"]),
             pa.array([rows.column("doc_id").to_numpy(zero_copy_only=False).astype("<i8").tobytes()], pa.binary()),
             pa.array([rows.column("held_out").to_numpy(zero_copy_only=False).tobytes()], pa.binary()),
             pa.array([bounds.tobytes()], pa.binary()), pa.array([len(data)], pa.int64()),
             pa.array([pa.compress(data.tobytes(), codec="zstd", asbytes=True)], pa.binary())],
            names=["block", "doc_ids", "held_out", "bounds", "size", "texts"])


def _planes(values: np.ndarray) -> bytes:
    """Bytes of equal weight side by side; sorted or small values then compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def _values(planes: bytes, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).reshape(-1).view(dtype)


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """word_hashes of a block, some whole texts at a time to save memory."""
    words, counts, a = [], [], 0
    while a < len(bounds) - 1:
        b = max(a + 1, int(np.searchsorted(bounds, bounds[a] + SLICE_BYTES, "right")) - 1)
        some, first = word_hashes(data[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a])
        words.append(some)
        counts.append(np.diff(first))
        a = b
    return np.concatenate(words), np.concatenate([[0], np.cumsum(np.concatenate(counts))])


class Sequence:
    """The tokens of a block: every text's words and an end, and the distinct words and bigrams among them."""

    def __init__(self, block: dict):
        self.docs = np.frombuffer(block["doc_ids"], "<i8")
        self.held_out = np.frombuffer(block["held_out"], bool)
        data = pa.decompress(block["texts"], decompressed_size=block["size"], codec="zstd") if block["size"] else b""
        words, first = _words(np.frombuffer(data, np.uint8), np.frombuffer(block["bounds"], np.int64))
        tokens = np.insert(words, first[1:], END)
        self.first = first + np.arange(len(first))
        states = np.empty_like(tokens)
        states[1:] = tokens[:-1]
        states[self.first[:-1]] = START
        self.words, self.word = np.unique(tokens, return_inverse=True)
        self.pairs, self.pair = np.unique(mix(states * np.uint64(0x9E3779B97F4A7C15) ^ tokens), return_inverse=True)
        self.training = np.repeat(~self.held_out, np.diff(self.first))

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """How often each distinct word and bigram occurs in training texts."""
        return tuple(np.bincount(at[self.training], minlength=n).astype(np.uint32)
                     for at, n in ((self.word, len(self.words)), (self.pair, len(self.pairs))))


def _parts(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each of `parts` equal ranges of hashes begins in sorted keys."""
    edges = np.array([(k << 64) // parts for k in range(parts)], dtype=np.uint64)
    return np.append(np.searchsorted(keys, edges), len(keys))


def _requests(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            seq = Sequence(block)
            word_counts, pair_counts = seq.counts()
            rows = []
            for k, (a, b, c, d) in enumerate(zip(w := _parts(seq.words, parts), w[1:],
                                                 p := _parts(seq.pairs, parts), p[1:])):
                if b > a or d > c:
                    rows.append({"block": block["block"], "part": k, "words": _planes(seq.words[a:b]),
                                 "word_counts": _planes(word_counts[a:b]), "pairs": _planes(seq.pairs[c:d]),
                                 "pair_counts": _planes(pair_counts[c:d])})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                [("block", pa.string()), ("part", pa.int64()),
                 *((x, pa.binary()) for x in ("words", "word_counts", "pairs", "pair_counts"))]))


def _totals(keys: list[bytes], counts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """Each request's counts over all requests, and the counts of the distinct keys."""
    keys = [_values(k, np.uint64) for k in keys]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(at, np.concatenate([_values(c, np.uint32) for c in counts]), len(distinct)).astype(np.uint64)
    return [_planes(x) for x in np.split(total[at], np.cumsum([len(k) for k in keys])[:-1])], total


def _answers(table: pa.Table) -> pa.Table:
    words, total = _totals(table["words"].to_pylist(), table["word_counts"].to_pylist())
    pairs, _ = _totals(table["pairs"].to_pylist(), table["pair_counts"].to_pylist())
    once = lambda n: pa.array([int(n)] + [0] * (table.num_rows - 1), pa.int64())
    return pa.table({"block": table["block"], "part": table["part"], "word_totals": pa.array(words, pa.binary()),
                     "pair_totals": pa.array(pairs, pa.binary()), "tokens": once(total.sum()),
                     "distinct": once((total > 0).sum())})


class Automaton:
    """The states and arcs that the tokens of one block can reach."""

    def __init__(self, seq: Sequence, word_totals: np.ndarray, pair_totals: np.ndarray, tokens: int, distinct: int,
                 texts: int):
        self.counts = word_totals.astype(float)
        self.root = (self.counts + 0.1) / (tokens + 0.1 * (distinct + 1))
        self.arcs = pair_totals.astype(float)
        self.texts = texts

    def read(self, seq: Sequence, weight: float, left_out: int = 0) -> np.ndarray:
        """log10 probability of every text.

        After a word the automaton is in that word's state, whether an arc or the failure arc was taken, so the
        state is carried by shifting the sequence, and all texts are read in one sweep.
        """
        state = np.empty(len(seq.word))
        state[1:] = self.counts[seq.word[:-1]]
        state[seq.first[:-1]] = self.texts
        arc = np.maximum(self.arcs[seq.pair] - left_out, 0)
        step = np.log10(weight * arc / np.maximum(state - left_out, 1) + (1 - weight) * self.root[seq.word])
        return np.add.reduceat(step, seq.first[:-1])


def _scores(table_blocks: pa.Table, table_answers: pa.Table, tokens: int, distinct: int, texts: int) -> pa.Table:
    answers = table_answers.sort_by("part")
    word_totals, pair_totals = (np.concatenate([_values(x, np.uint64) for x in answers[c].to_pylist()])
                                for c in ("word_totals", "pair_totals"))
    seq = Sequence(table_blocks.to_pylist()[0])
    model = Automaton(seq, word_totals, pair_totals, tokens, distinct, texts)
    at = seq.first[:-1]
    known = word_totals[seq.word] > 0
    lists = lambda left: pa.array(list(np.stack([model.read(seq, w, left) for w in WEIGHTS], 1)), pa.list_(pa.float64()))
    return pa.table({"doc_id": seq.docs, "held_out": seq.held_out, "n_tokens": np.diff(seq.first),
                     "n_known": np.add.reduceat(known.astype(np.int64), at),
                     "known_logs": np.add.reduceat(np.log10(model.counts + 0.1)[seq.word], at),
                     "scores": lists(0), "left_out": lists(1)})


def score_texts(docs: DataFrame, held_out: str, work_dir: str) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score of every text.

    `docs` has doc_id (long, unique, not null) and text; other columns are ignored. `held_out` is an SQL condition
    that marks the texts from which nothing is learned; null counts as false. Words are runs of characters other
    than ASCII white space with A-Z in lower case; every text ends with an end token, so a null or empty text has
    one. Blocks and counts are written below `work_dir`, which all executors must reach.
    """
    spark = docs.sparkSession
    docs.select("doc_id", "text", F.expr(f"coalesce({held_out}, false)").alias("held_out")) \
        .mapInArrow(_pack, _BLOCK).write.parquet(f"{work_dir}/blocks")
    blocks = spark.read.schema(_BLOCK).parquet(f"{work_dir}/blocks")
    parts = max(1, blocks.count())

    def answer(table: pa.Table) -> pa.Table:
        return _answers(table)

    blocks.mapInArrow(partial(_requests, parts=parts), _REQUEST).groupBy("part").applyInArrow(answer, _ANSWER) \
        .write.parquet(f"{work_dir}/counts")
    counts = spark.read.schema(_ANSWER).parquet(f"{work_dir}/counts")
    tokens, distinct = (int(x or 0) for x in counts.agg(F.sum("tokens"), F.sum("distinct")).first())
    texts = docs.where(f"not coalesce({held_out}, false)").count()

    def score(one: pa.Table, two: pa.Table) -> pa.Table:
        return _scores(one, two, tokens, distinct, texts)

    scored = blocks.groupBy("block").cogroup(counts.select("block", "part", "word_totals", "pair_totals").groupBy("block")) \
        .applyInArrow(score, _SCORE)
    scored.write.parquet(f"{work_dir}/scores")
    scored = spark.read.schema(_SCORE).parquet(f"{work_dir}/scores")
    likely = scored.where("not held_out").agg(*[F.sum(F.col("left_out")[k]) for k in range(len(WEIGHTS))]).first()
    best = max(range(len(WEIGHTS)), key=lambda k: -np.inf if likely[k] is None else likely[k])
    norm = float(np.log10(tokens + 0.1 * (distinct + 1)))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         (F.col("known_logs") - F.col("n_tokens") * norm).alias("base_score"),
                         F.col("scores")[best].alias("score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; one in ten, by the crc32 of its id, is held out."""
    return score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                       f"crc32(cast(doc_id as string)) % {FOLDS} = 0", scratch_path(spark, "lm"))
