"""Near-duplicate documents: banded MinHash candidates, sequential Bayesian pruning, exact verification.

Two documents are linked when their sets of five-word shingles have a Jaccard similarity of 0.75 or
more. Documents with equal sets are one class, so exact copies cost one row however many there are.

- Every class gets 240 MinHash values, one byte of each is kept, and 40 bands of six values are its
  bucket keys. A pair at the threshold meets in some band with probability 0.9996.
- Every document is compared with one other of its buckets, and further only where verified links have not
  joined a bucket into one group (see buckets.py).
- A candidate pair is compared 24 signature bytes at a time and dropped as soon as the posterior
  probability of a similarity of 0.75 or more falls below `miss_probability`.
- Surviving pairs are verified on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetpulse.llm.buckets import SIMILAR, linked_groups, sent_if_small, shared_buckets
from streetpulse.llm.words import mix, shingle_hashes, text_slices, word_hashes
from streetpulse.session import shared_dir

BANDS, ROWS = 40, 6
HASHES = BANDS * ROWS
STEP = 24
MISS_PROBABILITY = 0.0005

_MULTIPLIERS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_BAND_PLACES = mix(np.arange(1001, 1001 + HASHES, dtype=np.uint64)).reshape(BANDS, ROWS) | np.uint64(1)


def _minima(shingles: np.ndarray) -> np.ndarray:
    """The 240 MinHash values of a non-empty set."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    best = np.full(HASHES, 0xFFFFFFFF, dtype=np.uint32)
    for i in range(0, len(low), 512):
        np.minimum(best, (low[i:i + 512, None] * _MULTIPLIERS).min(axis=0), out=best)
    return best


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: set size, a 128-bit key of the set, bucket keys and signature bytes."""
    for rows, data, bounds in text_slices(batches):
        words, first = word_hashes(data, bounds)
        sizes, keys, bands, bytes_ = [], [], [], []
        for a, b in zip(first[:-1], first[1:]):
            s = shingle_hashes(words[a:b])
            sizes.append(len(s))
            if len(s):
                low = _minima(s)
                keys.append(np.array([s.sum(), mix(s).sum()], dtype=np.uint64).tobytes())
                sums = (low.reshape(BANDS, ROWS).astype(np.uint64) * _BAND_PLACES).sum(axis=1)
                bands.append(mix(sums + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
                bytes_.append((low * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8).tobytes())
            else:
                keys.append(None)
                bands.append(None)
                bytes_.append(None)
        yield pa.record_batch([rows.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                               pa.array(bands, pa.list_(pa.int64())), pa.array(bytes_, pa.binary())],
                              names=["doc_id", "n_shingles", "set_key", "bands", "signature"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: its sorted shingle hashes as bytes."""
    for rows, data, bounds in text_slices(batches):
        words, first = word_hashes(data, bounds)
        sets = [shingle_hashes(words[a:b]).tobytes() for a, b in zip(first[:-1], first[1:])]
        yield pa.record_batch([rows.column("doc_id"), pa.array(sets, pa.binary())], names=["id", "shingles"])


@lru_cache(maxsize=8)
def least_matches(miss_probability: float, similar: int = SIMILAR) -> tuple[int, ...]:
    """Fewest equal bytes among the first 24, 48, ... at which a pair is still kept.

    The similarity has a uniform prior; two bytes of unlike values agree once in 256 times.
    """
    s = (np.arange(4000) + 0.5) / 4000
    p = s + (1 - s) / 256
    out = []
    for n in range(STEP, HASHES + 1, STEP):
        for m in range(n + 1):
            like = m * np.log(p) + (n - m) * np.log1p(-p)
            like = np.exp(like - like.max())
            if like[s >= similar / 100].sum() / like.sum() >= miss_probability:
                out.append(m)
                break
    return tuple(out)


def _plausible(batches: Iterator[pa.RecordBatch], miss_probability: float) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures leave a similarity of 0.75 or more possible."""
    least = least_matches(miss_probability)
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, HASHES)
                for c in ("sig_a", "sig_b"))
        alive, matches = np.arange(len(a)), np.zeros(len(a), dtype=np.int64)
        for k, fewest in enumerate(least):
            part = slice(k * STEP, (k + 1) * STEP)
            matches = matches + (a[alive, part] == b[alive, part]).sum(axis=1)
            keep = matches >= fewest
            alive, matches = alive[keep], matches[keep]
        yield batch.select(["a", "b"]).take(pa.array(alive))


def _verified(batches: Iterator[pa.RecordBatch], similar: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose full shingle sets are similar enough."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("set_a"), batch.column("set_b")):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * both >= similar * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def shingle_sets(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """id and shingles (sorted hashes as bytes) of the documents with these ids."""
    return docs.join(sent_if_small(ids.withColumnRenamed("id", "doc_id")), "doc_id", "left_semi") \
        .mapInArrow(_sets, "id long, shingles binary")


def _links(pairs: DataFrame, signatures: DataFrame, docs: DataFrame, miss_probability: float) -> DataFrame:
    """The pairs (a, b) that are near duplicates."""
    sig = signatures.select("doc_id", "signature", "n_shingles")
    one = sig.select(F.col("doc_id").alias("a"), F.col("signature").alias("sig_a"), F.col("n_shingles").alias("n_a"))
    two = sig.select(F.col("doc_id").alias("b"), F.col("signature").alias("sig_b"), F.col("n_shingles").alias("n_b"))
    close = (100 * F.least("n_a", "n_b") >= SIMILAR * F.greatest("n_a", "n_b"))
    candidates = pairs.join(one, "a").join(two, "b").where(close).select("a", "b", "sig_a", "sig_b") \
        .mapInArrow(partial(_plausible, miss_probability=miss_probability), "a long, b long") \
        .checkpoint(eager=True)
    sets = shingle_sets(candidates.select(F.explode(F.array("a", "b")).alias("id")).distinct(), docs)
    return candidates.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a") \
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b") \
        .mapInArrow(partial(_verified, similar=SIMILAR), "a long, b long")


def near_duplicates(docs: DataFrame, miss_probability: float = MISS_PROBABILITY) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    `docs` has doc_id (long, unique, not null) and text; other columns are ignored. A null or blank text
    has no shingles and is linked with nothing. component_id is the smallest doc_id reachable over links,
    and a document is kept when that is its own. The order of rows and repeated texts do not matter.
    """
    docs = docs.select("doc_id", "text")
    signatures = docs.mapInArrow(
        _signatures, "doc_id long, n_shingles long, set_key binary, bands array<long>, signature binary") \
        .checkpoint(eager=True)
    classes = signatures.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("id"))
    heads = signatures.withColumnRenamed("doc_id", "id").join(classes.select("id"), "id", "left_semi")
    labels = linked_groups(shared_buckets(heads), partial(_links, signatures=signatures, docs=docs,
                                                          miss_probability=miss_probability),
                           partial(shingle_sets, docs=docs))
    component = classes.join(labels, "id", "left").withColumn("component_id", F.coalesce("label", "id"))
    return signatures.select("doc_id", "n_shingles", "set_key") \
        .join(component.select("set_key", "component_id"), "set_key", "left") \
        .withColumn("component_id", F.coalesce("component_id", "doc_id")) \
        .select("doc_id", "n_shingles", "component_id", (F.col("component_id") == F.col("doc_id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    shared_dir(spark)
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
