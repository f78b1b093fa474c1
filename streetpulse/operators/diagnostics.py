"""Checks of model results: implied counts, residuals, slack statistics, run comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetpulse.functions.modalities import ALL, MODALITIES
from streetpulse.functions.ranking import exact_quantiles, with_global_index
from streetpulse.operators.allocation import street_catalog, unpivot_densities
from streetpulse.operators.counts import spread

CELL = ["data_source", "data_source_index"]
RUN_CELL_TIME = ["run_id", "data_source", "data_source_index", "timestamp"]


def implied_counts(densities_long: DataFrame, lengths: DataFrame,
                   cell_modes: DataFrame) -> DataFrame:
    """Count each cell would report if the densities were true: sum of l * density.

    For 'all' the sum runs over the four modalities, else over that modality.
    `cell_modes` holds each cell's mapped modalities ('all' included).
    """
    per_street = spread(densities_long, "street_object_id").join(
        lengths.select("street_object_id", *CELL, "length"), "street_object_id", "inner")
    # One row per cell and time carries the sums of all modes, so that they are made and moved once.
    people, of = F.col("length") * F.col("density"), lambda m: F.col("modality") == m
    sums = [F.struct(F.lit(m).alias("modality"), F.sum(F.when(of(m), people)).alias("implied"), F.max(of(m)).alias("_given"))
            for m in MODALITIES]
    total = F.struct(F.lit(ALL).alias("modality"), F.sum(people).alias("implied"), F.lit(True).alias("_given"))
    both = per_street.groupBy(*RUN_CELL_TIME).agg(F.array(*sums, total).alias("_m")) \
        .select(*RUN_CELL_TIME, F.inline("_m")).where("_given")
    return (both.join(cell_modes.select(*CELL, "modality").distinct(), CELL + ["modality"], "inner")
            .select("run_id", *CELL, "modality", "timestamp", "implied"))


def cell_residuals(prepared: DataFrame, implied: DataFrame, run_times: DataFrame) -> DataFrame:
    """Prepared count minus implied count, per run, cell, modality and run timestamp."""
    counts = prepared.groupBy(*CELL, "modality", "timestamp").agg(F.sum("count").alias("count"))
    rows = counts.join(run_times.select("run_id", "timestamp").distinct(), "timestamp", "inner")
    out = rows.join(implied, ["run_id", *CELL, "modality", "timestamp"], "left")
    return out.select("run_id", *CELL, "modality", "timestamp", "count", "implied",
                      (F.col("count") - F.col("implied")).alias("residual"))


def audit_constraints(residuals: DataFrame, slacks: DataFrame, tol: float = 1e-6) -> DataFrame:
    """Cells whose implied count lies outside count widened by its relative slack."""
    s = slacks.select(*RUN_CELL_TIME, F.col("solution").alias("slack")).dropDuplicates(RUN_CELL_TIME)
    rows = residuals.where(F.col("implied").isNotNull()).join(s, RUN_CELL_TIME, "inner")
    below = F.col("implied") < (1 - F.col("slack")) * F.col("count") - F.lit(tol)
    above = F.col("implied") > (1 + F.col("slack")) * F.col("count") + F.lit(tol)
    side = F.when(below, F.lit("below")).when(above, F.lit("above"))
    return (rows.withColumn("side", side).where(F.col("side").isNotNull())
            .select("run_id", *CELL, "modality", "timestamp", "count", "implied", "slack", "side"))


def negative_slacks(slacks: DataFrame, tol: float = 1e-9) -> DataFrame:
    """Per run and source: slacks below -tol and the distinct cells holding them."""
    neg = slacks.where(F.col("solution") < -tol)
    return neg.groupBy("run_id", "data_source").agg(
        F.count(F.lit(1)).alias("negatives"),
        F.countDistinct("data_source_index").alias("cells"))


def slack_summary(slacks: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per run and source."""
    vals = slacks.where(F.col("solution").isNotNull())
    group = ["run_id", "data_source"]
    stats = vals.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.avg("solution").alias("mean"),
        F.stddev_samp("solution").alias("std"), F.min("solution").alias("min"),
        F.max("solution").alias("max"))
    quart = exact_quantiles(vals, group, "solution", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    return stats.join(quart, group, "left").select(
        *group, "n", "mean", "std", "min", "p25", "p50", "p75", "max")


def slack_histogram(slacks: DataFrame, bins: int = 10) -> DataFrame:
    """Equal-width bins of |slack| per run and source; the maximum falls in the last bin."""
    group = ["run_id", "data_source"]
    vals = slacks.where(F.col("solution").isNotNull()).select(*group, F.abs("solution").alias("v"))
    rng = vals.groupBy(*group).agg(F.min("v").alias("_lo"), F.max("v").alias("_hi"))
    lo = F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 0.5).otherwise(F.col("_lo"))
    hi = F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 0.5).otherwise(F.col("_hi"))
    edges = rng.select(*group, lo.alias("lo"), hi.alias("hi")) \
        .withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(float(bins))) \
        .withColumn("edges", F.transform(F.sequence(F.lit(0), F.lit(bins - 1)),
                                         lambda i: F.col("lo") + i * F.col("width")))
    binned = vals.join(edges, group, "inner").select(
        *group, F.greatest(F.lit(1), F.size(F.filter("edges", lambda e: e <= F.col("v")))).alias("bin"))
    counts = binned.groupBy(*group, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = edges.select(*group, "lo", "hi", "width", "edges",
                        F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [*group, "bin"], "left")
    upper = F.when(F.col("bin") == bins, F.col("hi")) \
        .otherwise(F.element_at("edges", F.col("bin") + 1))
    return out.select(*group, F.col("bin").cast("int"),
                      F.element_at("edges", F.col("bin")).alias("lower"), upper.alias("upper"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def extreme_slack_cells(slacks: DataFrame, k: int = 3) -> DataFrame:
    """Per run and source, the k cells with the largest and the smallest peak |slack|.

    The rank filter lets Spark keep only k rows per group before the shuffle.
    """
    peaks = slacks.where(F.col("solution").isNotNull()).groupBy("run_id", *CELL) \
        .agg(F.max(F.abs("solution")).alias("peak"))
    part = ["run_id", "data_source"]
    top = peaks.withColumn("rank", F.row_number().over(
        Window.partitionBy(*part).orderBy(F.col("peak").desc(), F.col("data_source_index").asc()))) \
        .where(F.col("rank") <= k).withColumn("side", F.lit("largest"))
    bottom = peaks.withColumn("rank", F.row_number().over(
        Window.partitionBy(*part).orderBy(F.col("peak").asc(), F.col("data_source_index").asc()))) \
        .where(F.col("rank") <= k).withColumn("side", F.lit("smallest"))
    return top.unionByName(bottom).select(
        "run_id", "data_source", "side", F.col("rank").cast("int"), "data_source_index", "peak")


def compare_runs(densities: DataFrame, run_a: str = "run_a", run_b: str = "run_b") -> DataFrame:
    """Full outer comparison of two runs per street, modality and time, worst first."""
    long = unpivot_densities(densities.dropDuplicates())
    key = ["street_object_id", "timestamp", "modality"]
    a = long.where(F.col("run_id") == run_a).select(*key, F.col("density").alias("density_a"))
    b = long.where(F.col("run_id") == run_b).select(*key, F.col("density").alias("density_b"))
    both = a.join(b, key, "full_outer")
    da, db = F.col("density_a"), F.col("density_b")
    diff = F.abs(db - da)
    rows = both.select(
        "street_object_id", "modality", "timestamp", "density_a", "density_b",
        F.when(da != 0, F.try_divide(db, da)).alias("ratio"),
        diff.alias("abs_error"),
        F.when(da != 0, F.try_divide(diff, F.abs(da))).alias("rel_error"))
    ranked = with_global_index(rows, [F.col("abs_error").desc_nulls_last(),
                                      F.col("street_object_id").asc(), F.col("modality").asc(),
                                      F.col("timestamp").asc()], "_gidx")
    return ranked.select("street_object_id", "modality", "timestamp", "density_a", "density_b",
                         "ratio", "abs_error", "rel_error",
                         (F.col("_gidx") + 1).cast("long").alias("rank"))


def scale_for_map(densities: DataFrame, run_id: str = "run_a", column: str = "mot_density",
                  classes: int = 6) -> DataFrame:
    """Min-max position and quantile class (1 + cut points strictly below) per density row."""
    rows = densities.where(F.col("run_id") == run_id).select(
        "street_object_id", "timestamp", F.col(column).alias("value"))
    probs = {f"c{i}": i / classes for i in range(1, classes)}
    lo = rows.agg(F.min("value")).scalar()
    hi = rows.agg(F.max("value")).scalar()
    cuts = exact_quantiles(rows.withColumn("_one", F.lit(1)), ["_one"], "value", probs)
    v = F.col("value")
    pos = F.when(v.isNull(), None).when(hi == lo, F.lit(0.0)).otherwise((v - lo) / (hi - lo))
    below = sum(F.coalesce((cuts.select(c).scalar() < v).cast("int"), F.lit(0)) for c in probs)
    qclass = F.when(v.isNull(), None).otherwise(F.lit(1) + below).cast("int")
    joined = rows
    return joined.select("street_object_id", "timestamp", "value", pos.alias("position"),
                         qclass.alias("quantile_class"))


def stack_runs(densities: DataFrame, n: int = 25) -> DataFrame:
    """Rows of all runs for the n smallest street ids present in any run."""
    first = densities.select("street_object_id").distinct().orderBy("street_object_id").limit(n)
    return densities.join(F.broadcast(first), "street_object_id", "left_semi") \
        .select(*densities.columns)


def attach_street_geometry(densities: DataFrame, segments: DataFrame) -> DataFrame:
    """Stored densities with the street geometry added (null when unknown)."""
    geo = street_catalog(segments).select("street_object_id", "street_object_geometry")
    return densities.join(geo, "street_object_id", "left") \
        .select(*densities.columns, "street_object_geometry")


def conserved_totals(densities: DataFrame, components: DataFrame, segments: DataFrame) -> DataFrame:
    """People on each street network per run, time and modality, and in total."""
    lengths = street_catalog(segments).select("street_object_id", "street_object_length")
    long = unpivot_densities(densities)
    rows = (long.join(components.select("street_object_id", "component"), "street_object_id", "inner")
            .join(lengths, "street_object_id", "inner"))
    key = ["run_id", "timestamp", "component"]
    per_mode = rows.groupBy(*key, "modality").agg(
        F.sum(F.col("street_object_length") * F.col("density")).alias("people"))
    total = per_mode.groupBy(*key).agg(F.sum("people").alias("people")) \
        .withColumn("modality", F.lit("total"))
    return per_mode.unionByName(total).select(*key, "modality", "people")
