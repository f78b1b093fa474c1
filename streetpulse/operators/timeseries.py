"""Series operations: gap filling, upsampling onto a grid, day batches, step numbers.

All windows partition by the series key, so one shuffle serves the whole chain.
After the roll-up a series holds at most one row per minute, which bounds the
work of any one window partition by the time span, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetpulse.functions.timefuncs import MICROS, utc_date
from streetpulse.operators.counts import ROLLED_COLUMNS, SERIES

STEP_SECONDS = 300


def _reading(col: str = "count") -> F.Column:
    return F.when(F.col(col).isNotNull(),
                  F.struct(F.unix_micros("timestamp").alias("t"), F.col(col).alias("v")))


def interpolate_gaps(snapshots: DataFrame) -> DataFrame:
    """Fill a null count lying between two non-null counts of its series, linearly in time.

    Leading and trailing nulls stay null. Uses running frames in both
    directions, so each series is scanned in linear time.
    """
    before = Window.partitionBy(*SERIES).orderBy(F.col("timestamp").asc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*SERIES).orderBy(F.col("timestamp").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last(_reading(), ignorenulls=True).over(before)
    nxt = F.last(_reading(), ignorenulls=True).over(after)
    df = snapshots.withColumn("_prev", prev).withColumn("_next", nxt)
    t = F.unix_micros("timestamp")
    line = F.col("_prev.v") + (F.col("_next.v") - F.col("_prev.v")) * \
        ((t - F.col("_prev.t")) / (F.col("_next.t") - F.col("_prev.t")))
    filled = F.when(F.col("count").isNull() & F.col("_prev").isNotNull()
                    & F.col("_next").isNotNull(), line).otherwise(F.col("count"))
    return df.select(*[filled.alias("count") if c == "count" else F.col(c)
                       for c in ROLLED_COLUMNS])


def upsample_counts(filled: DataFrame, step_seconds: int = STEP_SECONDS) -> DataFrame:
    """Put each series on a grid of `step_seconds` from its first reading.

    Rows with a null count are dropped. Readings on the grid are anchors; every
    grid time without a reading, up to the series' last reading, gets a count
    linear between the anchors around it, or the last anchor's count after it.
    Original rows are all kept (they win ties); new rows have a null speed.

    Each anchor emits itself plus the grid times up to the next anchor, so the
    rows are generated in one pass between neighbouring anchors, never as one
    array per series.
    """
    step = step_seconds * MICROS
    series = Window.partitionBy(*SERIES)
    # By the timestamp itself, as the rows of interpolate_gaps already lie in that order.
    later = Window.partitionBy(*SERIES).orderBy(F.col("timestamp").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    rows = (filled.where(F.col("count").isNotNull())
            .withColumn("_t", F.unix_micros("timestamp"))
            .withColumn("_first", F.min("_t").over(series))
            .withColumn("_last", F.max("_t").over(series))
            .withColumn("_anchor", F.pmod(F.col("_t") - F.col("_first"), F.lit(step)) == 0))
    next_anchor = F.last(F.when(F.col("_anchor"), F.struct(F.col("_t").alias("t"),
                                                            F.col("count").alias("v"))),
                         ignorenulls=True).over(later)
    rows = rows.withColumn("_next", next_anchor)
    start = F.col("_t") + F.lit(step)
    stop = F.coalesce(F.col("_next.t") - F.lit(step), F.col("_last"))
    times = F.when(F.col("_anchor") & (start <= stop), F.sequence(start, stop, F.lit(step))) \
        .otherwise(F.array().cast("array<long>"))
    value = lambda g: F.when(F.col("_next").isNull(), F.col("count")).otherwise(
        F.col("count") + (F.col("_next.v") - F.col("count"))
        * ((g - F.col("_t")) / (F.col("_next.t") - F.col("_t"))))
    entry = lambda t, v, s: F.struct(t.alias("t"), v.alias("v"), s.alias("s"))
    own = F.array(entry(F.col("_t"), F.col("count"), F.col("speed")))
    grid = F.transform(times, lambda g: entry(g, value(g), F.lit(None).cast("double")))
    out = rows.select(*SERIES, F.explode(F.concat(own, grid)).alias("_e"))
    return out.select(
        "data_source", "data_source_index",
        F.timestamp_micros(F.col("_e.t")).alias("timestamp"), "modality",
        F.col("_e.v").alias("count"), F.col("_e.s").alias("speed"), "measurement_type")


def assign_batches(prepared: DataFrame) -> DataFrame:
    """Label rows with their day batch: the UTC calendar date of the timestamp."""
    return prepared.withColumn("batch", utc_date(F.col("timestamp")))


def step_schedule(batched: DataFrame, mix_every: int = 4) -> DataFrame:
    """Number each batch's distinct timestamps from 0 and mark first, mixed or unmixed.

    The distinct timestamps of a batch are few (one per grid step), so the
    per-batch window is small whatever the data volume.
    """
    steps = batched.select("batch", "timestamp").distinct()
    w = Window.partitionBy("batch").orderBy("timestamp")
    step = (F.row_number().over(w) - 1).cast("int")
    kind = F.when(F.col("step") == 0, F.lit("first")) \
        .when(F.pmod(F.col("step"), F.lit(mix_every)) == 0, F.lit("mixed")) \
        .otherwise(F.lit("unmixed"))
    return steps.withColumn("step", step).withColumn("kind", kind)
