"""Near-duplicate embeddings: all pairs with a cosine of 0.95 or more, by a subspace pigeonhole join.

Unit vectors with that cosine are at most d apart, d * d = 2 - 2 * 0.95. Vectors are rotated to their principal
axes, which are dealt into blocks of some eight coordinates. The squared distance is the sum over the blocks, so
if every block has a share of d * d in proportion to its variance, a linked pair keeps within the share of at least
one block.

Vectors that are close along the first axes are packed into tiles of up to 4,096. Each block is joined by range:
two tiles are candidates if their boxes in that block are no further apart than its share allows. The union of the
candidate tile pairs is verified vector by vector. Tiles are dealt into groups, and a task verifies the pairs between
two groups, so that a tile is sent once for each group instead of once for each tile it is compared with. Nothing is
emitted per pair: a task returns each vector's number of links and the smallest ids that they lead to.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streetpulse.operators.graph import connected_components
from streetpulse.session import shared_dir

COSINE = 0.95
BLOCK_AXES = 8
TILE = 4_096
STRIPE = 512
#: Groups of tiles that give enough pairs to share out, and tiles of a group at most, as a task holds two groups.
GROUPS, GROUP_TILES = 12, 16
#: Vectors whose principal axes set the rotation; any rotation gives the same links.
SAMPLE = 5_000

_TILE_SCHEMA = "tile long, ids binary, vectors binary, lo array<double>, hi array<double>"
_LINK_SCHEMA = pa.schema([("vec_id", pa.int64()), ("n", pa.int64()), ("reaches", pa.int64())])


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that no square overflows or vanishes
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _matrix(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of the usable rows, and which rows these are."""
    usable = np.asarray(pc.fill_null(pc.equal(pc.list_value_length(column), size), False))
    flat = column.filter(pa.array(usable)).flatten().cast(pa.float64())
    x = np.asarray(pc.fill_null(flat, float("nan"))).reshape(-1, size)
    top = np.abs(x).max(axis=1, initial=0)
    good = np.isfinite(top) & (top > 0)
    usable[np.flatnonzero(usable)[~good]] = False
    return x[good], usable


def _placed(batches: Iterator[pa.RecordBatch], axes: np.ndarray, kind: str) -> Iterator[pa.RecordBatch]:
    """Usable vectors as numbers of `kind`, with a place along the principal axes that is near for near vectors."""
    for batch in batches:
        x, usable = _matrix(batch.column("embedding"), len(axes))
        steps = np.clip((_unit(x) @ axes[:, :4] + 1) * 128, 0, 255).astype(np.int64)
        place = np.zeros(len(x), dtype=np.int64)
        for bit in range(7, -1, -1):
            for k in range(steps.shape[1]):
                place = place << 1 | steps[:, k] >> bit & 1
        yield pa.record_batch([batch.column("vec_id").filter(pa.array(usable)), pa.array(place),
                               pa.array([v.tobytes() for v in x.astype(kind)], pa.binary())],
                              names=["vec_id", "place", "vector"])


def _tiles(batches: Iterator[pa.RecordBatch], axes: np.ndarray, kind: str, tile: int) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    part, n = TaskContext.get().partitionId(), 0
    for batch in batches:
        for k in range(0, batch.num_rows, tile):
            rows = batch.slice(k, tile)
            data = b"".join(rows.column("vector").to_pylist())
            y = _unit(np.frombuffer(data, kind).reshape(-1, len(axes)).astype(float)) @ axes
            yield pa.record_batch(
                [pa.array([part << 32 | n]),
                 pa.array([rows.column("vec_id").to_numpy().tobytes()], pa.binary()),
                 pa.array([data], pa.binary()), pa.array([y.min(0)], pa.list_(pa.float64())),
                 pa.array([y.max(0)], pa.list_(pa.float64()))], names=["tile", "ids", "vectors", "lo", "hi"])
            n += 1


def _head(y: np.ndarray) -> np.ndarray:
    """The first half of the axes, and the length of the rest: no pair's product is below its cosine."""
    half = (y.shape[1] + 1) // 2
    return np.column_stack([y[:, :half], np.linalg.norm(y[:, half:], axis=1)]).astype(np.float32)


def _linked(x: np.ndarray, y: np.ndarray, head_x: np.ndarray, head_y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of x and y, in order, whose cosine is COSINE or more in double precision."""
    maybe = head_x @ head_y.T >= COSINE - 1e-4
    if np.count_nonzero(maybe) * 100 > maybe.size:  # so many that one product settles them sooner
        near = x.astype(np.float32) @ y.astype(np.float32).T
        maybe, sure = near >= COSINE - 1e-4, near >= COSINE + 1e-4
    else:
        sure = None
    i, j = np.nonzero(maybe)
    keep = np.zeros(len(i), dtype=bool) if sure is None else sure[i, j]
    open_ = np.flatnonzero(~keep)
    for k in range(0, len(open_), 100_000):
        some = open_[k:k + 100_000]
        keep[some] = np.einsum("ij,ij->i", x[i[some]], y[j[some]]) >= COSINE
    return i[keep], j[keep]


def _links(batches: Iterable[pa.RecordBatch], size: int, kind: str = "f8",
           axes: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Per tile pair and vector: number of links, and the smallest id that it reaches by them."""
    axes = np.eye(size) if axes is None else axes
    for batch in batches:
        for row in batch.to_pylist():
            ids_a, ids_b = (np.frombuffer(row[c], np.int64) for c in ("ids_a", "ids_b"))
            x, y = (_unit(np.frombuffer(row[c], kind).reshape(-1, size).astype(float)) for c in ("vectors_a", "vectors_b"))
            head_x, head_y = _head(x @ axes), _head(y @ axes)
            same = row["a"] == row["b"]
            for k in range(0, len(x), STRIPE):
                one = ids_a[k:k + STRIPE]
                i, j = _linked(x[k:k + STRIPE], y, head_x[k:k + STRIPE], head_y)
                if same:
                    i, j = i[i + k != j], j[i + k != j]
                if not len(i):
                    continue
                starts = np.flatnonzero(np.diff(i, prepend=-1))
                lead, reach = one.copy(), ids_b.copy()
                while True:
                    before = lead.copy(), reach.copy()
                    lead[i[starts]] = np.minimum(lead[i[starts]], np.minimum.reduceat(reach[j], starts))
                    np.minimum.at(reach, j, lead[i])
                    if np.array_equal(before[0], lead) and np.array_equal(before[1], reach):
                        break
                rows, columns = np.bincount(i, minlength=len(one)), np.bincount(j, minlength=len(ids_b))
                use_a, use_b = rows > 0, columns > 0
                yield pa.record_batch(
                    [pa.array(np.concatenate([one[use_a], ids_b[use_b]])),
                     # In a tile's pair with itself every link is seen from both sides.
                     pa.array(np.concatenate([rows[use_a], np.zeros(use_b.sum(), int) if same else columns[use_b]])),
                     pa.array(np.concatenate([lead[use_a], reach[use_b]]))], names=["vec_id", "n", "reaches"])


def _links_of_groups(tiles: pa.Table, axes: np.ndarray, kind: str) -> pa.Table:
    """Links between the tiles of two groups and the partners listed with them, summed by vector and id reached."""
    rows = {row["tile"]: row for row in tiles.to_pylist()}
    pairs = (pa.RecordBatch.from_pylist([{
        "a": a, "ids_a": row["ids"], "vectors_a": row["vectors"],
        "b": b, "ids_b": rows[b]["ids"], "vectors_b": rows[b]["vectors"]}]) for a, row in rows.items() for b in row["partners"])
    found = pa.Table.from_batches(_links(pairs, len(axes), kind, axes), _LINK_SCHEMA)
    return found.group_by(["vec_id", "reaches"]).aggregate([("n", "sum")]) \
        .select(["vec_id", "n_sum", "reaches"]).rename_columns(_LINK_SCHEMA.names)


def near_duplicate_vectors(vectors: DataFrame, tile: int = TILE) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    `vectors` has vec_id (long, unique, not null) and embedding (a list of numbers). Vectors that are null, zero or
    hold null or non-finite numbers link with nothing; others link with vectors of their own length only, one length
    being joined after the other. component_id is the smallest vec_id reachable over links, and a vector is kept when
    that is its own. At most `tile` vectors are compared with as many others at once.
    """
    single = vectors.schema["embedding"].dataType == T.ArrayType(T.FloatType(), vectors.schema["embedding"].dataType.containsNull)
    vectors = vectors.where("vec_id is not null") \
        .select("vec_id", F.col("embedding").cast("array<float>" if single else "array<double>").alias("embedding"))
    ids = vectors.select("vec_id")
    sizes = [(r["size"], r["count"]) for r in vectors.where("size(embedding) > 0").groupBy(F.size("embedding").alias("size"))
             .count().where("count > 1").orderBy("size").collect()]
    none = vectors.sparkSession.createDataFrame([], "vec_id long, n long, reaches long")
    links = reduce(DataFrame.unionByName, [
        _links_of_size(vectors.where(F.size("embedding") == k), k, n, "f4" if single else "f8", tile) for k, n in sizes], none)
    groups = connected_components(links.select(F.col("vec_id").alias("src"), F.col("reaches").alias("dst")))
    return ids.join(links.groupBy("vec_id").agg(F.sum("n").alias("n_links")), "vec_id", "left") \
        .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left") \
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                F.coalesce("label", "vec_id").alias("component_id")) \
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _links_of_size(vectors: DataFrame, size: int, count: int, kind: str, tile: int) -> DataFrame:
    """Numbers of links, and the smallest ids that they lead to, among `count` vectors of one length: vec_id, n, reaches."""
    sample, _ = _matrix(vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
                        .column("embedding").combine_chunks(), size)
    sample = _unit(sample)
    variance, axes = np.linalg.eigh(sample.T @ sample + 1e-9 * np.eye(size))
    variance, axes = variance[::-1], np.ascontiguousarray(axes[:, ::-1])

    groups = max(min(GROUPS, ceil(count / tile)), ceil(count / (GROUP_TILES * tile)))
    placed = vectors.mapInArrow(partial(_placed, axes=axes, kind=kind), "vec_id long, place long, vector binary")
    tiles = placed.repartitionByRange(groups, "place", "vec_id").sortWithinPartitions("place", "vec_id") \
        .mapInArrow(partial(_tiles, axes=axes, kind=kind, tile=tile), _TILE_SCHEMA).checkpoint(eager=True)
    blocks = max(1, size // BLOCK_AXES)
    pairs = None
    for b in range(blocks):
        share = (2 - 2 * COSINE) * variance[b::blocks].sum() / variance.sum() + 1e-9
        reach = float(np.sqrt(share))
        of = lambda c: F.array(*[F.col(c)[k] for k in range(b, size, blocks)])
        boxes = tiles.select("tile", of("lo").alias("lo"), of("hi").alias("hi"))
        cell = lambda x: F.floor(x / (2 * reach))
        boxes = boxes.withColumn("cell", F.explode(F.sequence(cell(F.col("lo")[0] - reach / 2), cell(F.col("hi")[0] + reach / 2))))
        one, two = (boxes.select("cell", *[F.col(c).alias(f"{c}_{x}") for c in ("tile", "lo", "hi")]) for x in "ab")
        gap = lambda i: F.greatest(F.lit(0.0), F.col("lo_a")[i] - F.col("hi_b")[i], F.col("lo_b")[i] - F.col("hi_a")[i])
        apart = sum(gap(i) * gap(i) for i in range(len(range(b, size, blocks))))
        found = one.join(two, "cell").where((F.col("tile_a") <= F.col("tile_b")) & (apart <= float(share))) \
            .select(F.col("tile_a").alias("a"), F.col("tile_b").alias("b"))
        pairs = found if pairs is None else pairs.unionByName(found)
    group = lambda t: F.shiftright(t, 32) % groups
    pairs = pairs.distinct().withColumns({"i": F.least(group("a"), group("b")), "j": F.greatest(group("a"), group("b"))})
    sent = pairs.select("i", "j", F.col("a").alias("tile"), F.col("b").alias("partner")) \
        .unionByName(pairs.select("i", "j", F.col("b").alias("tile"), F.lit(None).cast("long").alias("partner"))) \
        .groupBy("i", "j", "tile").agg(F.collect_list("partner").alias("partners"))

    def links(table: pa.Table) -> pa.Table:
        return _links_of_groups(table, axes, kind)

    return sent.join(tiles.select("tile", "ids", "vectors"), "tile").groupBy("i", "j") \
        .applyInArrow(links, "vec_id long, n long, reaches long").checkpoint(eager=True)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the embeddings table, whatever the labels."""
    shared_dir(spark)
    return near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
