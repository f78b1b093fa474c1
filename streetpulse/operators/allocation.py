"""From prepared counts to per-street targets: lengths, weights, allocation, blending.

The per-cell factors (street lengths, weights, the normaliser W) depend only on
the network, not on time, so they are computed once as a small table and
joined to the counts; Spark's adaptive planner broadcasts them when their
measured size allows and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetpulse.functions.modalities import (
    ALL, MAX_DENSITY, MODALITIES, max_density_of, modality_of, modality_set)
from streetpulse.operators.blending import blend_counts

CELL = ["data_source", "data_source_index"]


def modalities_table(spark) -> DataFrame:
    """The four modalities with their density caps."""
    return spark.createDataFrame([(m, MAX_DENSITY[m]) for m in MODALITIES],
                                 "modality string, max_density double")


def street_catalog(segments: DataFrame) -> DataFrame:
    """One row per street: length and geometry from its lowest-id segment row holding them."""
    sid = F.col("street_segment_id")
    return segments.groupBy("street_object_id").agg(
        F.min_by("street_object_length",
                 F.when(F.col("street_object_length").isNotNull(), sid)).alias("street_object_length"),
        F.min_by("street_object_geometry",
                 F.when(F.col("street_object_geometry").isNotNull(), sid)).alias("street_object_geometry"),
    )


def street_cell_lengths(segments: DataFrame) -> DataFrame:
    """Length of each street inside each cell, with the street's full length."""
    lengths = segments.groupBy("street_object_id", *CELL) \
        .agg(F.sum("street_segment_length").alias("length"))
    full = street_catalog(segments).select("street_object_id",
                                           F.col("street_object_length").alias("street_length"))
    return lengths.join(full, "street_object_id", "left") \
        .select("street_object_id", *CELL, "length", "street_length")


def cell_modalities(mapped: DataFrame) -> DataFrame:
    """Modalities each cell observes; a cell with an 'all' reading observes all four."""
    observed = mapped.select(*CELL, "modality").distinct()
    return (observed.select(*CELL, F.explode(modality_set(F.col("modality"))).alias("modality"))
            .distinct())


def normalize_weights(raw: DataFrame) -> DataFrame:
    """Raw per-street weights to one mean weight per street and modality.

    bike -> bike, walk -> pedestrian, bus + car + truck + van -> motorised,
    background 1; null counts as 0; rows equal in street and the four values
    count once.
    """
    z = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    per_row = raw.select(
        F.col("WS_OIDN_left").alias("street_object_id"),
        F.lit(1.0).alias("bg_density"),
        z("bike").alias("bike_density"),
        (z("bus") + z("car") + z("truck") + z("van")).alias("mot_density"),
        z("walk").alias("pedestrian_density"),
    ).distinct()
    long = per_row.unpivot("street_object_id", list(MODALITIES), "modality", "weight")
    return long.groupBy("street_object_id", "modality").agg(F.avg("weight").alias("weight"))


def default_weights(segments: DataFrame) -> DataFrame:
    """Weight 1 for every street of the segments table and each modality."""
    streets = segments.select("street_object_id").distinct()
    modes = F.explode(F.array(*[F.lit(m) for m in MODALITIES]))
    return streets.select("street_object_id", modes.alias("modality"), F.lit(1.0).alias("weight"))


def countable(lengths: DataFrame) -> DataFrame:
    """Every cell of the network with each modality that a count of it can have."""
    modes = F.explode(F.array(*[F.lit(m) for m in (ALL, *MODALITIES)]))
    return lengths.select(*CELL).distinct().select(*CELL, modes.alias("modality"))


def allocation_factors(lengths: DataFrame, weights: DataFrame) -> DataFrame:
    """Per cell and counted modality, each street and mode's share w / W and its length.

    The table grows with the network, not with time, and needs no pass over the counts.
    """
    pairs = countable(lengths).withColumnRenamed("modality", "counted_modality")
    spread = pairs.select(*CELL, "counted_modality",
                          F.explode(modality_set(F.col("counted_modality"))).alias("modality"))
    cell_streets = lengths.select("street_object_id", *CELL, "length")
    rows = (spread.join(cell_streets, CELL, "inner")
            .join(weights.select("street_object_id", "modality", "weight"),
                  ["street_object_id", "modality"], "left")
            .withColumn("weight", F.coalesce(F.col("weight"), F.lit(0.0))))
    norm = rows.groupBy(*CELL, "counted_modality") \
        .agg(F.sum(F.col("length") * F.col("weight")).alias("_W"))
    return (rows.join(norm, CELL + ["counted_modality"], "inner")
            .select(*CELL, "counted_modality", "street_object_id", "modality", "length",
                    F.when(F.col("_W") != 0, F.try_divide(F.col("weight"), F.col("_W")))
                    .otherwise(F.lit(0.0)).alias("share")))


ALLOCATION_COLUMNS = ["data_source", "data_source_index", "counted_modality", "timestamp",
                      "street_object_id", "modality", "length", "target"]


def allocation_rows(prepared: DataFrame, lengths: DataFrame, weights: DataFrame) -> DataFrame:
    """allocate_counts' rows with the count itself kept as `count`, and its measurement type."""
    counts = prepared.select(*CELL, F.col("modality").alias("counted_modality"), "measurement_type",
                             "timestamp", "count")
    factors = allocation_factors(lengths, weights)
    return (counts.join(factors, CELL + ["counted_modality"], "inner")
            .withColumn("target", F.when(F.col("share") == 0, F.lit(0.0))
                        .otherwise(F.col("count") * F.col("share")))
            .select(*ALLOCATION_COLUMNS, "count", "measurement_type"))


def allocate_counts(prepared: DataFrame, lengths: DataFrame, weights: DataFrame) -> DataFrame:
    """Spread each count over its cell's streets and modes: target = N * w / W (0 if W = 0)."""
    return allocation_rows(prepared, lengths, weights).select(*ALLOCATION_COLUMNS)


def blend_targets(targets: DataFrame) -> DataFrame:
    """Length-squared weighted blend of targets per street, mode and time.

    a = sum(l^2), q = -2 sum(l^2 * target), estimate = -q / (2a).
    """
    l2 = F.col("length") * F.col("length")
    # The modes are summed side by side and then unpivoted: a quarter of the rows to shuffle.
    of = lambda m, x: F.when(F.col("modality") == m, x)
    wide = targets.groupBy("street_object_id", "timestamp").agg(*[
        F.struct(F.lit(m).alias("modality"), F.count(of(m, F.lit(1))).alias("n"), F.sum(of(m, l2)).alias("a"),
                 (F.lit(-2.0) * F.sum(of(m, l2 * F.col("target")))).alias("q")).alias(m) for m in MODALITIES])
    agg = wide.select("street_object_id", "timestamp", F.explode(F.array(*MODALITIES)).alias("_m")) \
        .where("_m.n > 0").select("street_object_id", "timestamp", "_m.modality", "_m.a", "_m.q")
    est = F.when(F.col("a") != 0, F.try_divide(-F.col("q"), F.lit(2.0) * F.col("a")))
    return agg.select("street_object_id", "modality", "timestamp", "a", "q", est.alias("estimate"))


def blend_wide(targets: DataFrame) -> DataFrame:
    """`pivot_densities(blend_targets(targets))` in one aggregation.

    Per street and time, each modality's length-squared weighted target is a
    pair of conditional sums, so the allocation rows are shuffled once instead
    of once for the blend and again for the pivot.
    """
    l2 = F.col("length") * F.col("length")
    cols = []
    for m in MODALITIES:
        is_m = F.col("modality") == m
        a = F.sum(F.when(is_m, l2))
        b = F.sum(F.when(is_m, l2 * F.col("target")))
        cols.append(F.when(a != 0, F.try_divide(b, a)).alias(m))
    return targets.groupBy("street_object_id", "timestamp").agg(*cols)


def pivot_densities(long: DataFrame, value: str = "estimate") -> DataFrame:
    """Long densities to one row per street and time with a column per modality."""
    return (long.groupBy("street_object_id", "timestamp")
            .pivot("modality", list(MODALITIES)).agg(F.first(value))
            .select("street_object_id", "timestamp", *MODALITIES))


def unpivot_densities(wide: DataFrame) -> DataFrame:
    """Wide densities to (modality, density) rows; null densities stay as rows."""
    ids = [c for c in wide.columns if c not in MODALITIES]
    return wide.unpivot(ids, list(MODALITIES), "modality", "density")


def count_envelopes(prepared: DataFrame, lengths: DataFrame, bounds: dict | None = None) -> DataFrame:
    """Per count: which bound sides apply, the cell's street count and its capacity.

    `bounds` maps a data source to the sides ('counts_lower', 'counts_upper')
    that apply; a source absent from it gets both.
    """
    bounds = bounds or {}
    src = F.col("data_source")
    lower_ok = F.lit(True)
    upper_ok = F.lit(True)
    for source, sides in bounds.items():
        lower_ok = F.when(src == source, F.lit("counts_lower" in sides)).otherwise(lower_ok)
        upper_ok = F.when(src == source, F.lit("counts_upper" in sides)).otherwise(upper_ok)
    pairs = countable(lengths)
    cell_streets = lengths.select("street_object_id", *CELL, "length")
    cap = (pairs.select(*CELL, "modality", F.explode(modality_set(F.col("modality"))).alias("_m"))
           .join(cell_streets, CELL, "inner")
           .groupBy(*CELL, "modality")
           .agg(F.sum(F.col("length") * max_density_of(F.col("_m"))).alias("capacity")))
    streets = cell_streets.groupBy(*CELL).agg(F.countDistinct("street_object_id").alias("streets"))
    out = (prepared.select(*CELL, "modality", "timestamp", "count")
           .join(cap, CELL + ["modality"], "left")
           .join(streets, CELL, "left"))
    return out.select(
        *CELL, "modality", "timestamp", "count",
        F.when(lower_ok, F.col("count")).alias("lower"),
        F.when(upper_ok, F.col("count")).alias("upper"),
        F.coalesce(F.col("streets"), F.lit(0)).cast("long").alias("streets"),
        F.coalesce(F.col("capacity"), F.lit(0.0)).alias("capacity"),
        (F.col("count") > F.coalesce(F.col("capacity"), F.lit(0.0))).alias("over_capacity"))


def allocate_uniform(prepared: DataFrame, lengths: DataFrame) -> DataFrame:
    """Older unweighted estimate: sum(l^2 * N / Lc) / sum(l^2) over the cells covering a street."""
    # Gathered by cell first, as the blend packs the sums by cell.
    per_cell = prepared.repartition(*CELL).groupBy(*CELL, "timestamp").agg(F.sum("count").alias("count")) \
        .withColumn("modality", F.lit(ALL)).withColumn("measurement_type", F.lit(None).cast("string"))
    cell_len = lengths.groupBy(*CELL).agg(F.sum("length").alias("_Lc")).where("_Lc is not null and _Lc != 0")
    factors = lengths.join(cell_len, CELL).select(
        *CELL, F.lit(ALL).alias("counted_modality"), "street_object_id", F.lit(MODALITIES[0]).alias("modality"), "length",
        (1 / F.col("_Lc")).alias("share"))
    return blend_counts(per_cell, lengths, factors, wide=True) \
        .select("street_object_id", "timestamp", F.col(MODALITIES[0]).alias("density"))


def mapped_cell_modalities(counts: DataFrame) -> DataFrame:
    """Distinct (cell, mapped modality) of raw counts, 'all' included."""
    return counts.select(*CELL, modality_of(F.col("modality")).alias("modality")).distinct()
