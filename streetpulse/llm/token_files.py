"""Token-id files with direct access to any token: directly addressable codes.

The ids of many documents form one sequence in ascending doc_id order, cut into segments of whole documents.
A segment is one row of a Parquet table, so any store that Spark reaches can hold it:

    part, segment   place in the sequence      doc_ids, doc_ends   documents and where each one's ids end
    first_doc       smallest doc_id            n_tokens            ids in the segment
    level_0..2      one byte of each id that reaches this level, lowest byte first
    more_0, more_1  one bit for each byte of that level: the id goes on in the next level
    rank_0, rank_1  set bits before every 512th bit, so that a place in the next level is found at once

To read token i, take byte i of level 0; if its bit is set, its place in level 1 is the directory's count plus
the set bits since. No other token is decoded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streetpulse.llm.bytepair import byte_pairs, tokenizer_path
from streetpulse.llm.words import text_slices
from streetpulse.session import scratch_path

END_ID = 2
LEVELS = 3
RANK_BITS = 512
_LEVELS = ", ".join([f"level_{k} binary" for k in range(LEVELS)]
                    + [f"more_{k} binary, rank_{k} binary" for k in range(LEVELS - 1)])
FILE_SCHEMA = "part int, segment int, first_doc long, n_tokens long, doc_ids binary, doc_ends binary, " + _LEVELS


def pack(ids: np.ndarray) -> dict[str, bytes]:
    """The levels, continuation bits and rank directories of a run of ids below 2**24."""
    out, rest = {}, np.asarray(ids, dtype=np.uint32)
    if len(rest) and rest.max() >> (8 * LEVELS):
        raise ValueError(f"ids must be below 2**{8 * LEVELS}")
    for k in range(LEVELS):
        out[f"level_{k}"] = (rest & 0xFF).astype(np.uint8).tobytes()
        if k < LEVELS - 1:
            more = rest > 0xFF
            out[f"more_{k}"] = np.packbits(more, bitorder="little").tobytes()
            counts = np.add.reduceat(more, np.arange(0, len(more), RANK_BITS), dtype=np.uint32) if len(more) else more
            out[f"rank_{k}"] = (np.cumsum(counts) - counts).astype("<u4").tobytes()
            rest = rest[more] >> 8
    return out


def unpack(segment: dict) -> np.ndarray:
    """All ids of a segment."""
    ids = np.frombuffer(segment[f"level_{LEVELS - 1}"], np.uint8).astype(np.uint32)
    for k in reversed(range(LEVELS - 1)):
        low = np.frombuffer(segment[f"level_{k}"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(segment[f"more_{k}"], np.uint8), count=len(low), bitorder="little")
        low[more.astype(bool)] |= ids << 8
        ids = low
    return ids


def token_at(segment: dict, i: int) -> int:
    """Id number i of a segment, without decoding any other."""
    value = segment["level_0"][i]
    for k in range(LEVELS - 1):
        bits = segment[f"more_{k}"]
        if not bits[i >> 3] >> (i & 7) & 1:
            break
        block = i // RANK_BITS
        rank = int(np.frombuffer(segment[f"rank_{k}"], "<u4", count=1, offset=4 * block)[0])
        upto = int.from_bytes(bits[block * RANK_BITS // 8:i // 8 + 1], "little")
        i = rank + (upto & ((1 << (i - block * RANK_BITS)) - 1)).bit_count()
        value |= segment[f"level_{k + 1}"][i] << (8 * (k + 1))
    return value


def _segments(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """The segments of one sorted partition."""
    from pyspark import TaskContext

    bpe, part = byte_pairs(path), TaskContext.get().partitionId()
    schema = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("first_doc", pa.int64()), ("n_tokens", pa.int64()),
                        *((x.split()[0], pa.binary()) for x in ("doc_ids", "doc_ends", *_LEVELS.split(", ")))])
    for k, (rows, data, bounds) in enumerate(text_slices(batches)):
        ids, at = bpe.encode_texts(data, bounds)
        ids, ends = np.insert(ids, at[1:], end_id), at[1:] + np.arange(1, len(at))
        docs = rows.column("doc_id").to_numpy(zero_copy_only=False)
        row = {"part": part, "segment": k, "first_doc": int(docs[0]), "n_tokens": len(ids),
               "doc_ids": docs.astype("<i8").tobytes(), "doc_ends": ends.astype("<i8").tobytes(), **pack(ids)}
        yield pa.RecordBatch.from_pylist([row], schema=schema)


def write_token_files(docs: DataFrame, path: str, tokenizer_dir: str | None = None, end_id: int = END_ID) -> None:
    """Encode every whole text, append `end_id` to each, and write the ids in ascending doc_id order.

    `docs` has doc_id (long, unique, not null) and text; other columns are ignored. A null text is empty: its only
    id is the end. An empty table gives an empty table of segments.
    """
    docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id") \
        .mapInArrow(partial(_segments, path=tokenizer_path(tokenizer_dir), end_id=end_id), FILE_SCHEMA) \
        .write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for segment in batch.to_pylist():
            ids, ends = unpack(segment), np.frombuffer(segment["doc_ends"], "<i8")
            starts = np.concatenate([[0], ends[:-1]])
            crc = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends)]
            place = [pa.array(np.full(len(ends), segment[c], np.int32)) for c in ("part", "segment")]
            yield pa.record_batch([*place, pa.array(np.frombuffer(segment["doc_ids"], "<i8")), pa.array(starts),
                                   pa.array(ends - starts), pa.array(crc, pa.int64())],
                                  names=["part", "segment", "doc_id", "at", "n_tokens", "ids_crc32"])


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of token files: doc_id, start (ids before it), n_tokens and the crc32 of its ids."""
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    sizes = files.select("part", "segment", "n_tokens")
    # Two steps, so that no task orders the segments of all parts.
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n")).withColumn("group", F.floor(F.sqrt("part")))
    groups = parts.groupBy("group").agg(F.sum("n").alias("n")) \
        .withColumn("groups_before", F.coalesce(F.sum("n").over(before(F.lit(0)).orderBy("group")), F.lit(0)))
    offsets = parts.join(groups.drop("n"), "group").select("part", (F.col("groups_before") + F.coalesce(
        F.sum("n").over(before("group").orderBy("part")), F.lit(0))).alias("part_start"))
    starts = sizes.join(offsets, "part").select("part", "segment", (F.col("part_start") + F.coalesce(
        F.sum("n_tokens").over(before("part").orderBy("segment")), F.lit(0))).alias("start"))
    documents = files.mapInArrow(
        _documents, "part int, segment int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return documents.join(starts, ["part", "segment"]) \
        .select("doc_id", (F.col("start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def token_file_index(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the documents' token files to `path`, by default below the shared folder, and index what they hold."""
    path = path or scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
    return read_token_index(spark, path)
