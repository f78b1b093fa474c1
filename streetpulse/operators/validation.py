"""Scoring model densities against manual tallies.

A tally gives a band of plausible densities on its street; the score is the
length-weighted share of model steps inside the bands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetpulse.functions.modalities import TALLY_TYPES, tally_modality_of
from streetpulse.functions.timefuncs import MICROS, floor_time, seconds_between
from streetpulse.operators.allocation import unpivot_densities

MIN_SESSION_SECONDS = 295.0

# Walking, cycling and driving speeds used to turn a tally rate into a density, in m/s.
TALLY_SPEED = {"pedestrian": 1.5, "bike": 3.3}
DEFAULT_TALLY_SPEED = 13.7 / 3.6
# The band spans densities at 1.5 times and at 0.66 times the assumed speed.
FAST_FACTOR = 1.5
SLOW_FACTOR = 0.66


def acceptance_bands(sessions: DataFrame) -> DataFrame:
    """Density band of each session (over 295 s) and vehicle type: rate / (factor * speed)."""
    duration = seconds_between(F.col("end"), F.col("start"))
    kept = sessions.withColumn("_sec", duration).where(F.col("_sec") > MIN_SESSION_SECONDS)
    long = kept.select("sessionId", F.col("objectId").alias("street_object_id"), "start", "end",
                       "_sec", *[F.col(t).cast("double").alias(t) for t in TALLY_TYPES]) \
        .unpivot(["sessionId", "street_object_id", "start", "end", "_sec"], list(TALLY_TYPES),
                 "vehicle_type", "_count")
    speed = F.lit(DEFAULT_TALLY_SPEED)
    for vt, v in TALLY_SPEED.items():
        speed = F.when(F.col("vehicle_type") == vt, F.lit(v)).otherwise(speed)
    rate = F.col("_count") / F.col("_sec")
    return long.select("sessionId", "street_object_id", "start", "end", "vehicle_type",
                       (rate / (F.lit(FAST_FACTOR) * speed)).alias("lower"),
                       (rate / (F.lit(SLOW_FACTOR) * speed)).alias("upper"))


def expand_bands(bands: DataFrame, step_seconds: int = 300) -> DataFrame:
    """Spread bands over the grid times their sessions cover.

    Per street and vehicle type, sessions give start and end markers floored to
    the step. At one time a start beats an end, and among starts the later raw
    start, then the larger sessionId. Each grid time from the first to the last
    marker takes the latest marker at or before it, and is kept if that is a
    start. Grid times are generated between neighbouring markers only.
    """
    key = ["street_object_id", "vehicle_type"]
    starts = bands.select(*key, floor_time(F.col("start"), step_seconds).alias("t"),
                          F.lit(1).alias("is_start"), F.col("start").alias("raw_start"),
                          "sessionId", "lower", "upper")
    ends = bands.select(*key, floor_time(F.col("end"), step_seconds).alias("t"),
                        F.lit(0).alias("is_start"), F.lit(None).cast("timestamp").alias("raw_start"),
                        F.lit(None).cast("string").alias("sessionId"),
                        F.lit(None).cast("double").alias("lower"),
                        F.lit(None).cast("double").alias("upper"))
    markers = starts.unionByName(ends)
    winner = markers.groupBy(*key, "t").agg(
        F.max_by(F.struct("is_start", "lower", "upper"),
                 F.struct("is_start", "raw_start", "sessionId")).alias("_w"))
    w = Window.partitionBy(*key).orderBy("t")
    step = step_seconds * MICROS
    ordered = winner.where(F.lit(True)).withColumn("_next", F.lead("t").over(w))
    t0 = F.unix_micros("t")
    stop = F.coalesce(F.unix_micros("_next") - F.lit(step), t0)
    times = F.when(F.col("_w.is_start") == 1, F.sequence(t0, stop, F.lit(step))) \
        .otherwise(F.array().cast("array<long>"))
    return ordered.select(*key, F.explode(times).alias("_g"), "_w") \
        .select(*key, F.timestamp_micros("_g").alias("timestamp"),
                F.col("_w.lower").alias("lower"), F.col("_w.upper").alias("upper"))


def rollup_bands(expanded: DataFrame) -> DataFrame:
    """Sum vehicle-type bands into model modalities per street and time."""
    return (expanded.withColumn("modality", tally_modality_of(F.col("vehicle_type")))
            .groupBy("timestamp", "street_object_id", "modality")
            .agg(F.sum("lower").alias("density_lower_bound"),
                 F.sum("upper").alias("density_upper_bound")))


def band_hit_rates(densities: DataFrame, bands: DataFrame) -> DataFrame:
    """Share of joined steps whose density lies in the band, per run, street and modality."""
    long = unpivot_densities(densities)
    joined = long.join(bands, ["timestamp", "street_object_id", "modality"], "inner")
    d = F.col("density")
    hit = F.when(d.isNotNull() & (F.col("density_lower_bound") <= d)
                 & (d <= F.col("density_upper_bound")), 1.0).otherwise(0.0)
    return joined.groupBy("run_id", "street_object_id", "modality").agg(
        F.count(F.lit(1)).alias("steps"), F.avg(hit).alias("hit_rate"))


def missing_street_lengths(hits: DataFrame, streets: DataFrame) -> DataFrame:
    """Scored streets that have no length."""
    lengths = streets.select("street_object_id", "street_object_length")
    return (hits.select("street_object_id").distinct()
            .join(lengths, "street_object_id", "left")
            .where(F.col("street_object_length").isNull()).select("street_object_id"))


def validation_score(hits: DataFrame, streets: DataFrame) -> DataFrame:
    """Per run and modality: sum of hit_rate * length / T, T the length of the run's scored
    streets in any modality; 'overall' is the mean of the run's modality scores."""
    lengths = streets.select("street_object_id", "street_object_length")
    rows = hits.join(lengths, "street_object_id", "inner")
    total = rows.select("run_id", "street_object_id", "street_object_length").distinct() \
        .groupBy("run_id").agg(F.sum("street_object_length").alias("_T"))
    per_mode = rows.groupBy("run_id", "modality").agg(
        F.sum(F.col("hit_rate") * F.col("street_object_length")).alias("_s")) \
        .join(total, "run_id", "inner") \
        .select("run_id", "modality", (F.col("_s") / F.col("_T")).alias("score"))
    overall = per_mode.groupBy("run_id").agg(F.avg("score").alias("score")) \
        .withColumn("modality", F.lit("overall"))
    return per_mode.unionByName(overall).select("run_id", "modality", "score")


def tally_totals(tallies: DataFrame) -> DataFrame:
    """Vehicles tallied per street, and velo / bike."""
    cols = ["car", "pedestrian", "bike", "truck", "publicTransport", "velo"]
    agg = tallies.groupBy("objectId").agg(*[F.sum(c).alias(c) for c in cols])
    ratio = F.when((F.col("bike") != 0), F.try_divide(F.col("velo").cast("double"),
                                                      F.col("bike").cast("double")))
    return agg.select("objectId", *[F.col(c).cast("long") for c in cols], ratio.alias("velo_ratio"))


def survey_to_sessions(matched: DataFrame, start, end, session_id: str) -> DataFrame:
    """Matched survey points as tally sessions over one counting window."""
    rows = matched.where(F.col("outcome") == "matched")
    return rows.select(
        F.lit(session_id).alias("sessionId"), F.col("street_object_id").alias("objectId"),
        F.lit(start).cast("timestamp").alias("start"), F.lit(end).cast("timestamp").alias("end"),
        (F.col("Car") + F.col("Van")).alias("car"), F.col("Walk").alias("pedestrian"),
        F.col("Bike").alias("bike"), F.col("Truck").alias("truck"),
        F.col("Bus").alias("publicTransport"))
