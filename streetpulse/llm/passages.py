"""Passages that repeat across documents: paragraph MinHash banding with exact verification, and equal pieces of text.

A passage is a line of at least 25 words, or adjacent shorter lines that have as many together; a line without words
parts them. It is described by its distinct five-word shingles. 20 bands of five MinHash values bring two passages
with a Jaccard similarity of 0.75 together in 995 of 1,000 cases, and more similar ones more surely. Passages that meet
in a band are verified on their full sets, and verified links form groups.

Text can also repeat within longer lines or across other line breaks. So each document is also covered by pieces of 25
words that its words alone choose: of every 25 runs of 25 words that follow each other, the one with the smallest
hash. These runs span 49 words, so two documents that share so many words in a row have a piece in common. Equal
pieces form groups; they are not compared further, as one changed word makes most pieces dissimilar.

Of each group that reaches more than one document, the first passage is kept and the others are to be removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streetpulse.llm.buckets import SIMILAR, linked_groups, sent_if_small, shared_buckets
from streetpulse.llm.words import SPACE, mix, run_shingles, runs, text_slices, word_hashes
from streetpulse.session import shared_dir

LEAST_WORDS = 25
BANDS, ROWS = 20, 5
#: Of so many runs of LEAST_WORDS words that follow each other, one is a piece. Below 32, for `_pieces` keeps places in five bits.
PIECE_WINDOW = 25

_MULTIPLIERS = mix(np.arange(5001, 5001 + BANDS * ROWS, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_PLACES = mix(np.arange(7001, 7001 + BANDS * ROWS, dtype=np.uint64)).reshape(BANDS, ROWS) | np.uint64(1)
_WORD_PLACES = mix(np.arange(9001, 9001 + LEAST_WORDS, dtype=np.uint64)) | np.uint64(1)


class _Slice:
    """The words of some texts, and where their lines and passages begin."""

    def __init__(self, rows: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray):
        self.docs, self.data, self.bounds = rows.column("doc_id").to_numpy(), data, bounds
        # A line ends after its line feed, and where its text ends.
        self.cuts = np.unique(np.concatenate([bounds, np.flatnonzero(data == 10) + 1]))
        self.words, self.first = word_hashes(data, self.cuts)
        text, n = np.searchsorted(bounds, self.cuts[:-1], "right") - 1, np.diff(self.first)
        short = (n > 0) & (n < LEAST_WORDS)
        # Short lines go on with the passage of a short line before them.
        begins = np.ones(len(n), dtype=bool)
        begins[1:] = ~(short[1:] & short[:-1] & (text[1:] == text[:-1]))
        lines = np.flatnonzero(begins)
        ends = self.first[np.append(lines[1:], len(n))] if len(n) else self.first[:0]
        long = ends - self.first[lines] >= LEAST_WORDS
        self.lines, self.begins, self.ends = lines[long], self.first[lines[long]], ends[long]

    def sets(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the passages, and all shingles with their bounds."""
        shingles, ends = run_shingles(self.words, self.begins, self.ends)
        # Equal sets have equal ids.
        ids = mix(np.add.reduceat(mix(shingles), ends[:-1]) + np.diff(ends).astype(np.uint64)).view(np.int64)
        return ids, shingles, ends

    def places(self, at: np.ndarray, lines: np.ndarray, begins: np.ndarray, n_words: np.ndarray) -> list[np.ndarray]:
        """Document, line, character, word and number of words of what begins at the bytes `at`."""
        text = np.searchsorted(self.bounds, at, "right") - 1
        chars = np.concatenate([[0], np.cumsum((self.data & 0xC0) != 0x80)])
        heads = np.searchsorted(self.cuts, self.bounds[text])
        return [self.docs[text], lines - heads, chars[at] - chars[self.bounds[text]], begins - self.first[heads], n_words]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[_Slice]:
    for rows, data, bounds in text_slices(batches):
        yield _Slice(rows, data, bounds)


def _pieces(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each piece of the texts that begin at the words `first`."""
    n = len(words) - LEAST_WORDS + 1
    if n < PIECE_WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    h = np.zeros(n, dtype=np.uint64)
    for k, place in enumerate(_WORD_PLACES):
        h += words[k:k + n] * place
    h = mix(h)
    # Equal runs of a window differ by their place, so that text that repeats itself has no more pieces than other text.
    place = (np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))) % PIECE_WINDOW
    least, width = h & ~np.uint64(31) | place[:n].astype(np.uint64), 1
    while width < PIECE_WINDOW:
        step = min(width, PIECE_WINDOW - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = np.arange(len(least))
    # Windows that reach into the next text do not count.
    whole = starts + PIECE_WINDOW + LEAST_WORDS - 1 <= np.repeat(first[1:], np.diff(first))[:len(least)]
    at = np.unique((starts + ((least & np.uint64(31)).astype(np.int64) - place[:len(least)]) % PIECE_WINDOW)[whole])
    return at, h[at]


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "line", "start", "word", "n_words", "id", "bands"]
    for part in _slices(batches):
        if len(part.lines):
            ids, shingles, ends = part.sets()
            high = (shingles >> np.uint64(32)).astype(np.uint32)
            low = np.stack([np.minimum.reduceat(high * m, ends[:-1]) for m in _MULTIPLIERS], axis=1)
            sums = (low.reshape(-1, BANDS, ROWS).astype(np.uint64) * _PLACES).sum(axis=2)
            bands = mix(sums + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(bands) + 1) * BANDS, pa.int32()), pa.array(bands.ravel()))
            columns = part.places(part.cuts[part.lines], part.lines, part.begins, part.ends - part.begins)
            yield pa.record_batch([*[pa.array(c, pa.int64()) for c in (*columns, ids)], lists], names=names)
        at, ids = _pieces(part.words, part.first[np.searchsorted(part.cuts, part.bounds)])
        if len(at):
            starts = runs(~SPACE[part.data], part.cuts)[0][at]
            columns = part.places(starts, np.searchsorted(part.cuts, starts, "right") - 1, at, np.full(len(at), LEAST_WORDS))
            yield pa.record_batch([*[pa.array(c, pa.int64()) for c in (*columns, ids.view(np.int64))],
                                   pa.nulls(len(at), pa.list_(pa.int64()))], names=names)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _slices(batches):
        if not len(part.lines):
            continue
        ids, shingles, ends = part.sets()
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array([shingles[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])],
                                                                   pa.binary())], names=["id", "shingles"])


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("set_a"), batch.column("set_b")):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * both >= SIMILAR * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per passage that other documents repeat: doc_id, line, start (characters), n_words, group_id, kept.

    `docs` has doc_id (long, unique) and text; other columns are ignored. Rows without a doc_id and null texts have no
    passages. Text repeated within one document only is not reported. Of a group, the passage of the smallest doc_id,
    and of these the first, is kept. Of a run of 49 words or more that documents share, wherever their lines break,
    each has at least one piece of 25 words here, or a passage around it; pieces of one run can overlap. `line` and
    `start` are where a passage begins. A piece is left out where a longer passage says the same of it.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    found = docs.mapInArrow(_passages, "doc_id long, line long, start long, word long, n_words long, id long, bands array<long>") \
        .checkpoint(eager=True)
    passages, pieces = found.where("bands is not null"), found.where("bands is null")

    def sets_of(ids: DataFrame) -> DataFrame:
        ids = sent_if_small(ids)
        # One document for each set that is needed.
        heads = passages.join(ids, "id", "left_semi").groupBy("id").agg(F.min("doc_id").alias("doc_id"))
        return docs.join(sent_if_small(heads.select("doc_id").distinct()), "doc_id", "left_semi") \
            .mapInArrow(_sets, "id long, shingles binary").join(ids, "id", "left_semi").dropDuplicates(["id"])

    def links(pairs: DataFrame) -> DataFrame:
        pairs = pairs.checkpoint(eager=True)
        sets = sets_of(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()).checkpoint(eager=True)
        of = lambda x: sets.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}"))
        return pairs.join(of("a"), "a").join(of("b"), "b").mapInArrow(_verified, "a long, b long")

    labels = linked_groups(shared_buckets(passages), links, sets_of)
    first, last = F.min(F.struct("doc_id", "word")).alias("head"), F.max("doc_id").alias("last")
    sets = passages.groupBy("id").agg(first, last).join(labels, "id", "left").withColumn("group", F.coalesce("label", "id"))
    groups = sets.groupBy("group").agg(F.min("head").alias("head"), F.max("last").alias("last")) \
        .where("head.doc_id != last").select("group", "head")
    equal = pieces.groupBy("id").agg(first, last).where("head.doc_id != last").select("id", F.col("id").alias("group"), "head")

    def repeated(rows: DataFrame, member: DataFrame) -> DataFrame:
        return rows.join(sent_if_small(member), "id") \
            .select("doc_id", "line", "start", "word", "n_words", F.col("group").alias("group_id"),
                    (F.struct("doc_id", "word") == F.col("head")).alias("kept"), F.col("bands").isNull().alias("piece"))

    # Up to where the passages that begin no later than a piece reach: all of them, and those to be removed.
    end, before = F.col("word") + F.col("n_words"), Window.partitionBy("doc_id").orderBy("word")
    reach = lambda which: F.coalesce(F.max(F.when(which, end)).over(before), F.lit(0))
    return repeated(passages, sets.select("id", "group").join(groups, "group")).unionByName(repeated(pieces, equal)) \
        .withColumn("all", reach(~F.col("piece"))).withColumn("removed", reach(~F.col("piece") & ~F.col("kept"))) \
        .where(~F.col("piece") | (end > F.when(F.col("kept"), F.col("all")).otherwise(F.col("removed")))) \
        .select("doc_id", "line", "start", "n_words", "group_id", "kept")


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that repeat across the documents table."""
    shared_dir(spark)
    return repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
