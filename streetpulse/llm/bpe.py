"""BPE encoding and decoding of whole texts; long texts are encoded in halves and joined in a tree.

A text of more than `piece_chars` characters is halved until its pieces are at most that long, wherever the
cuts fall. Spark encodes the pieces in parallel. Neighbours are then joined pairwise: a window of ids around
the join is decoded and encoded anew, and doubled until both sides agree with it exactly. They agree

- at a space after a visible character on either side, where this tokenizer always starts afresh, or
- inside one long run of letters, digits or signs, if the window's first and last ids are those the halves
  have there: BPE ids are right when every two neighbours are, and the window's are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetpulse.llm.bytepair import BytePairs, byte_pairs, tokenizer_path
from streetpulse.llm.words import text_slices

PIECE_CHARS = 32_768
FIRST_WINDOW = 32

_ONE_RUN = regex.compile(r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+")
_FRESH = regex.compile(rb"[!-~](?=[ \t-\r])")
_SCHEMA = "doc_id long, n_tokens long, ids binary"


def join_halves(bpe: BytePairs, left: np.ndarray, right: np.ndarray, window: int = FIRST_WINDOW) -> np.ndarray:
    """Ids of the text whose halves have the ids `left` and `right`."""
    while True:
        i, j = max(0, len(left) - window), min(len(right), window)
        before, after = bpe.decode(left[i:]).tobytes(), bpe.decode(right[:j]).tobytes()
        while i and before[:1] and before[0] & 0xC0 == 0x80:  # begin at a whole character
            i -= 1
            before = bpe.decode(left[i:]).tobytes()
        while j < len(right) and bpe.decode(right[j:j + 1])[0] & 0xC0 == 0x80:
            j += 1
            after = bpe.decode(right[:j]).tobytes()
        marks = [m.end() for m in _FRESH.finditer(before)]
        x = 0 if i == 0 else marks[0] if marks else None
        marks = [m.end() for m in _FRESH.finditer(after)]
        y = len(after) if j == len(right) else marks[-1] if marks else None
        if x is not None and y is not None:
            middle = bpe.encode((before[x:] + after[:y]).decode())
            keep = i + int(np.searchsorted(np.cumsum(bpe.lengths[left[i:]]), x, "right")) if x else i
            drop = int(np.searchsorted(np.cumsum(bpe.lengths[right[:j]]), y, "right"))
            return np.concatenate([left[:keep], middle, right[drop:]])
        if min(len(before), len(after)) > bpe.longest_special and _ONE_RUN.fullmatch((before + after).decode()):
            middle = bpe.encode((before + after).decode())
            if i and j < len(right) and middle[0] == left[i] and middle[-1] == right[j - 1]:
                return np.concatenate([left[:i], middle, right[j:]])
        window *= 2


def join_pieces(bpe: BytePairs, pieces: list[np.ndarray]) -> np.ndarray:
    """Join neighbouring pieces pairwise until one is left."""
    while len(pieces) > 1:
        pieces = [join_halves(bpe, *pieces[k:k + 2]) if k + 1 < len(pieces) else pieces[k]
                  for k in range(0, len(pieces), 2)]
    return pieces[0]


def _decoded(bpe: BytePairs, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of 256 rows, with the text of the column ids in the new column decoded."""
    for k in range(0, batch.num_rows, 256):
        part = batch.slice(k, 256)
        texts = [bpe.decode(np.frombuffer(x.as_buffer(), "<u4")).tobytes().decode(errors="replace")
                 for x in part.column("ids")]
        yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, "decoded"])


def _encode(batches: Iterator[pa.RecordBatch], path: str, keep: tuple[str, ...], decode: bool) -> Iterator[pa.RecordBatch]:
    bpe = byte_pairs(path)
    for rows, data, bounds in text_slices(batches):
        ids, at = bpe.encode_texts(data, bounds)
        packed = [ids[a:b].astype("<u4").tobytes() for a, b in zip(at[:-1], at[1:])]
        out = pa.record_batch([*(rows.column(c) for c in keep), pa.array(np.diff(at)), pa.array(packed, pa.binary())],
                              names=[*keep, "n_tokens", "ids"])
        yield from _decoded(bpe, out) if decode else [out]


def _joined(table: pa.Table, path: str, decode: bool) -> pa.Table:
    table = table.sort_by("piece")
    pieces = [np.frombuffer(x.as_buffer(), "<u4").astype(np.int32) for x in table.column("ids")]
    ids = join_pieces(byte_pairs(path), pieces)
    out = pa.record_batch({"doc_id": table.column("doc_id")[:1].combine_chunks(), "n_tokens": pa.array([len(ids)]),
                           "ids": pa.array([ids.astype("<u4").tobytes()], pa.binary())})
    return pa.Table.from_batches(_decoded(byte_pairs(path), out) if decode else [out])


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None, piece_chars: int = PIECE_CHARS,
                     decode: bool = False) -> DataFrame:
    """One row per document: doc_id, n_tokens and ids, packed as little-endian unsigned 32-bit integers.

    `docs` has doc_id (long, unique, not null) and text. A null text is empty and has no ids. No special tokens
    are added; their strings in a text become their ids. With `decode` the ids are decoded again to the column decoded, by
    the same workers, so that no second set of them has to load the vocabulary.
    """
    path = tokenizer_path(tokenizer_dir)
    schema = _SCHEMA + ", decoded string" if decode else _SCHEMA
    docs = docs.select("doc_id", "text")
    long = F.coalesce(F.length("text") > piece_chars, F.lit(False))
    whole = docs.where(~long).mapInArrow(partial(_encode, path=path, keep=("doc_id",), decode=decode), schema)
    n = F.pow(2, F.ceil(F.log2(F.length("text") / piece_chars))).cast("int")
    cut = lambda k: F.floor(k * F.length("text") / F.col("n")).cast("int")
    pieces = docs.where(long).withColumn("n", n).select("doc_id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.col("n") - 1), lambda k: F.substring("text", cut(k) + 1, cut(k + 1) - cut(k)))
    ).alias("piece", "text")).repartition("doc_id", "piece")

    def join_table(table: pa.Table) -> pa.Table:
        return _joined(table, path, decode)

    joined = pieces.mapInArrow(partial(_encode, path=path, keep=("doc_id", "piece"), decode=False),
                               "doc_id long, piece int, n_tokens long, ids binary") \
        .groupBy("doc_id").applyInArrow(join_table, schema)
    return whole.unionByName(joined)


def _decode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    bpe = byte_pairs(path)
    for batch in batches:
        yield from _decoded(bpe, batch)


def decode_documents(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The rows of encode_documents with their text in the column decoded; special tokens are kept as text."""
    return encoded.select("doc_id", "n_tokens", "ids") \
        .mapInArrow(partial(_decode, path=tokenizer_path(tokenizer_dir)), _SCHEMA + ", decoded string")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return encode_documents(docs, decode=True).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256)
        .alias("decoded_sha256"))
