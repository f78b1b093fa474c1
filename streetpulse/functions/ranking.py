"""Global ordering helpers that keep the work spread over the cluster.

A window without a partition key, or an exact percentile aggregate, moves a
whole group into one task. These helpers sort with range partitioning instead
(large groups span several partitions), number rows inside each partition, and
add per-partition offsets; only one count per partition reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_global_index(df: DataFrame, order: list[Column | str], name: str = "_gidx") -> DataFrame:
    """Add a 0-based position of each row in the total order `order`.

    The sorted data is checkpointed to the shared folder first so that the
    partition contents the offsets are computed from are the ones numbered,
    also when a lost executor forces a recompute.
    """
    sorted_df = df.orderBy(*order).checkpoint(eager=True)
    sizes = {r[0]: r[1] for r in sorted_df.groupBy(F.spark_partition_id()).count().collect()}
    offsets = [0]
    for part in range(max(sizes, default=0)):
        offsets.append(offsets[-1] + sizes.get(part, 0))
    # The id holds the partition above its low 33 bits, and the row's place within the partition in them.
    place = F.col("_place")
    return sorted_df.withColumn("_place", F.monotonically_increasing_id()) \
        .withColumn(name, F.get(F.lit(offsets).cast("array<bigint>"), F.shiftright(place, 33).cast("int"))
                    + place.bitwiseAND(F.lit((1 << 33) - 1))) \
        .drop("_place")


def exact_quantiles(df: DataFrame, group: list[str], value: str,
                    probs: dict[str, float]) -> DataFrame:
    """Exact quantiles per group, linear between order statistics at rank (n - 1) * p.

    Returns one row per group with one column per entry of `probs`. Null values
    are left out.
    """
    vals = df.select(*group, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    indexed = with_global_index(vals, [*group, "_v"])
    sizes = indexed.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"), F.min("_gidx").alias("_start"))
    wanted = []
    for name, p in probs.items():
        pos = (F.col("_n") - 1) * F.lit(float(p))
        wanted.append(F.struct(F.lit(name).alias("q"), F.floor(pos).cast("long").alias("lo"),
                               F.ceil(pos).cast("long").alias("hi"),
                               (pos - F.floor(pos)).alias("frac")))
    picks = sizes.select(*group, "_start", F.explode(F.array(*wanted)).alias("_w"))
    ranks = picks.select(*group, "_start", "_w", F.explode(F.array(
        F.col("_start") + F.col("_w.lo"), F.col("_start") + F.col("_w.hi"))).alias("_gidx")).distinct()
    values = ranks.join(indexed.select("_gidx", "_v"), "_gidx", "inner")
    lo = values.where(F.col("_gidx") == F.col("_start") + F.col("_w.lo")) \
        .select(*group, F.col("_w.q").alias("q"), F.col("_v").alias("_lo"), F.col("_w.frac").alias("_frac"))
    hi = values.where(F.col("_gidx") == F.col("_start") + F.col("_w.hi")) \
        .select(*group, F.col("_w.q").alias("q"), F.col("_v").alias("_hi"))
    joined = lo.join(hi, [*group, "q"], "inner") if group else lo.join(hi, ["q"], "inner")
    result = joined.select(*group, "q", (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("_frac")).alias("_q"))
    if group:
        return result.groupBy(*group).pivot("q", list(probs)).agg(F.first("_q"))
    return result.groupBy().pivot("q", list(probs)).agg(F.first("_q"))
