"""Joining the members of hash buckets into groups without comparing all pairs."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetpulse.operators.graph import connected_components, forest_roots

#: Rows up to which a table of ids, hashes and positions is sent to all executors (some 50 MB); a larger one is
#: joined by shuffling both sides.
BROADCAST_ROWS = 1_000_000
#: Shares of two sets, in hundredths, from which they are linked.
SIMILAR = 75
SMALL, TILE = 8, 1_024


def sent_if_small(df: DataFrame) -> DataFrame:
    """Checkpointed, and marked for broadcast if it has at most BROADCAST_ROWS rows."""
    df = df.checkpoint(eager=True)
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def shared_buckets(rows: DataFrame) -> DataFrame:
    """Distinct (bucket, id) of the buckets with two ids or more; `rows` has id and an array `bands` of buckets."""
    # The outer form, as for the plain one Spark computes the array a second time to leave out empty ones.
    members = rows.select("id", F.explode_outer("bands").alias("bucket"))
    several = members.groupBy("bucket").agg(F.min("id").alias("lo"), F.max("id").alias("hi")) \
        .where("lo != hi").select("bucket")
    return members.join(sent_if_small(several), "bucket").distinct()


def _reached(table: pa.Table) -> pa.Table:
    """Pairs of groups of one tile pair that a link joins: every two members of different groups are compared, or joined already."""
    ids, slot = table.column("id").to_numpy(), table.column("slot").to_numpy()
    across = table.column("i")[0].as_py() != table.column("j")[0].as_py()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")]
    sizes = np.array([len(x) for x in sets])
    distinct, flat = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    labels, group = np.unique(table.column("label").to_numpy(), return_inverse=True)
    open_, edges = np.ones(len(ids), dtype=bool), []
    # Small groups first, so that the members of a large one have little left to compare.
    for x in np.argsort(np.bincount(group)[group], kind="stable"):
        open_[x] = False
        others = open_ & (group != group[x])
        if across:
            others &= slot != slot[x]
        if not others.any():
            continue
        mark = np.zeros(len(distinct), dtype=bool)
        mark[flat[ends[x] - sizes[x]:ends[x]]] = True
        both = np.add.reduceat(mark[flat].astype(np.int64), ends - sizes)
        for y in np.flatnonzero(others & (100 * both >= SIMILAR * (sizes + sizes[x] - both))):
            if group[y] != group[x]:
                edges.append((labels[group[x]], labels[group[y]]))
                group[group == group[y]] = group[x]
    return pa.table({"src": pa.array([a for a, _ in edges], pa.int64()), "dst": pa.array([b for _, b in edges], pa.int64())})


def linked_groups(members: DataFrame, links: Callable[[DataFrame], DataFrame],
                  sets: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(id, label) of the ids that links lead to a smaller one from; label is the smallest such id.

    `members` has bucket and id. `links` takes distinct pairs (a, b) and returns the linked ones; `sets` takes ids and
    returns each one's sorted distinct hashes as bytes (id, shingles). First, every id is compared with one other: the
    smallest that any of its buckets holds. Then only buckets that these links have not joined into one group matter:

    - one of up to SMALL members gives its pairs of different groups, at most 3.5 for each member
    - a larger one is cut into tiles of some TILE members; each pair of tiles is compared within a task, which returns
      just the links that join groups, so that neither a task nor the number of rows grows with the square of a bucket

    So every pair of a bucket is compared or in one group. The links found last join whole groups, so that only groups
    with such a link take part in the last search for components.
    """
    members = members.select("bucket", "id").checkpoint(eager=True)
    smallest = members.groupBy("bucket").agg(F.min("id").alias("hub"))
    parents = links(members.join(smallest, "bucket").groupBy("id").agg(F.min("hub").alias("a")).where("id != a")
                    .select("a", F.col("id").alias("b")))
    labels = forest_roots(parents.select(F.col("b").alias("node"), F.col("a").alias("parent"))).withColumnRenamed("node", "id")
    members = members.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
    apart = members.groupBy("bucket").agg(F.min("label").alias("lo"), F.max("label").alias("hi"), F.count("*").alias("n")) \
        .where("lo != hi").select("bucket", "n")
    members = members.join(apart, "bucket").select("bucket", "n", "id", "label").checkpoint(eager=True)

    small = members.where(F.col("n") <= SMALL)
    one, two = (small.select("bucket", F.col("id").alias(x), F.col("label").alias(f"label_{x}")) for x in "ab")
    pairs = one.join(two, "bucket").where("a < b and label_a != label_b").drop("bucket").distinct() \
        .checkpoint(eager=True)
    close = pairs.join(links(pairs.select("a", "b")), ["a", "b"]) \
        .select(F.col("label_a").alias("src"), F.col("label_b").alias("dst"))

    large = members.where(F.col("n") > SMALL)
    slots = F.ceil(F.col("n") / TILE)
    large = large.withColumn("slot", F.pmod(F.xxhash64("id"), slots)) \
        .withColumn("other", F.explode_outer(F.sequence(F.lit(0), slots - 1))) \
        .select("bucket", F.least("slot", "other").alias("i"), F.greatest("slot", "other").alias("j"), "slot", "id", "label")

    def reached(table: pa.Table) -> pa.Table:
        return _reached(table)

    joined = large.join(sets(large.select("id").distinct()), "id") \
        .groupBy("bucket", "i", "j").applyInArrow(reached, "src long, dst long")
    merged = connected_components(close.unionByName(joined)).select(F.col("node").alias("label"), F.col("label").alias("head")) \
        .where("label != head").checkpoint(eager=True)
    return labels.join(merged, "label", "left").select("id", F.coalesce("head", "label").alias("label")) \
        .unionByName(merged.select(F.col("label").alias("id"), F.col("head").alias("label")))
