"""Connected components on DataFrames, and the street network's components.

Components use the alternating large-star / small-star rounds of Kiveris et
al. (2014): every round is two grouped joins over the edge list, and the number
of rounds grows with the log of the component size, not with its diameter, so
long thin street networks converge quickly. Each round's edges are
checkpointed to the shared folder, cutting the lineage so that a lost executor
recomputes one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROUNDS = 100


def _undirected(edges: DataFrame) -> DataFrame:
    """Edges as (hi, lo) with hi > lo, no self loops, no repeats."""
    return edges.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")) \
        .where(F.col("hi") != F.col("lo")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")) \
        .unionByName(e.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    m = both.groupBy("u").agg(F.min("v").alias("_m")) \
        .select("u", F.least("u", "_m").alias("m"))
    return both.where(F.col("v") > F.col("u")).join(m, "u", "inner") \
        .select(F.col("v").alias("hi"), F.col("m").alias("lo")).where(F.col("hi") != F.col("lo"))


def _small_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("hi").agg(F.min("lo").alias("m"))
    spokes = e.join(m, "hi", "inner").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    centre = m.select("hi", F.col("m").alias("lo"))
    return spokes.unionByName(centre).where(F.col("hi") != F.col("lo")).distinct()


def _fingerprint(e: DataFrame) -> tuple:
    """Number of edges and two order-free hashes of them; equal for equal edge lists."""
    return tuple(e.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo")), F.bit_xor(F.xxhash64("lo", "hi"))).first())


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """(node, label) where label is the smallest node id of the node's component.

    `edges` has long columns src and dst; `nodes` (column node) adds nodes
    without edges, which label themselves. Without `nodes`, only nodes of some
    edge are returned.
    """
    e = _undirected(edges).checkpoint(eager=True)
    before = _fingerprint(e)
    for _ in range(MAX_ROUNDS):
        if not before[0]:
            break
        e = _small_star(_large_star(e)).checkpoint(eager=True)
        after = _fingerprint(e)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError("connected components did not converge")
    labels = e.select(F.col("hi").alias("node"), F.col("lo").alias("label")) \
        .unionByName(e.select(F.col("lo").alias("node"), F.col("lo").alias("label"))) \
        .groupBy("node").agg(F.min("label").alias("label"))
    if nodes is not None:
        extra = nodes.select("node").distinct().join(labels, "node", "left_anti") \
            .withColumn("label", F.col("node"))
        labels = labels.unionByName(extra)
    return labels


def forest_roots(parents: DataFrame) -> DataFrame:
    """(node, label) of every node with a parent; label is the root that its chain of parents ends at.

    `parents` has one row per node, (node, parent), with a parent smaller than the node. Each round replaces a
    parent by that one's parent, which halves the depth of every chain with a single join.
    """
    e = parents.select("node", F.col("parent").alias("label")).checkpoint(eager=True)
    for _ in range(MAX_ROUNDS):
        above = e.select(F.col("node").alias("label"), F.col("label").alias("_above"))
        e = e.join(above, "label", "left") \
            .select("node", F.coalesce("_above", "label").alias("label"), F.col("_above").isNotNull().alias("_moved")) \
            .checkpoint(eager=True)
        if e.where("_moved").isEmpty():
            return e.select("node", "label")
    raise RuntimeError("a chain of parents has no end")


def star_edges(members: DataFrame, group: list[str], node: str) -> DataFrame:
    """Link every member of a group to the group's smallest member (no all-pairs)."""
    smallest = members.groupBy(*group).agg(F.min(node).alias("_m"))
    return members.join(smallest, group, "inner").select(F.col(node).alias("src"), F.col("_m").alias("dst"))


def _cell_links(segments: DataFrame) -> DataFrame:
    return star_edges(segments.select("data_source", "data_source_index", "street_object_id").distinct(),
                      ["data_source", "data_source_index"], "street_object_id")


def cell_problems(segments: DataFrame) -> DataFrame:
    """(street_object_id, problem): streets that share cells, directly or through others, have one problem."""
    streets = segments.select(F.col("street_object_id").alias("node")).distinct()
    return connected_components(_cell_links(segments), streets) \
        .select(F.col("node").alias("street_object_id"), F.col("label").alias("problem"))


def network_components(intersections: DataFrame, segments: DataFrame) -> DataFrame:
    """Per street: component via physical intersections, lone and free flags, and the
    independent fusion problem it belongs to once shared cells also link streets."""
    streets = segments.select("street_object_id").unionByName(
        intersections.select("street_object_id")).distinct() \
        .select(F.col("street_object_id").alias("node"))
    physical = intersections.where(F.col("intersection_type") == "physical") \
        .select("intersection_id", "street_object_id").distinct()
    road_links = star_edges(physical, ["intersection_id"], "street_object_id")
    components = connected_components(road_links, streets)
    problems = connected_components(road_links.unionByName(_cell_links(segments)), streets)
    at_node = physical.select("street_object_id").distinct().withColumn("_at", F.lit(True))
    edge = segments.groupBy("street_object_id").agg(F.max(F.col("is_edge").cast("int")).alias("_edge"))
    out = (components.select(F.col("node").alias("street_object_id"), F.col("label").alias("component"))
           .join(problems.select(F.col("node").alias("street_object_id"), F.col("label").alias("problem")),
                 "street_object_id", "inner")
           .join(at_node, "street_object_id", "left")
           .join(edge, "street_object_id", "left"))
    lone = F.col("_at").isNull()
    free = F.when(lone, F.coalesce(F.col("_edge"), F.lit(0)) == 1)
    return out.select("street_object_id", "component", lone.alias("lone"), free.alias("free"), "problem")
