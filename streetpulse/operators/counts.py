"""Cleaning of count readings: deduplicate, snap, map modes, roll up, convert.

Every function takes and returns DataFrames; nothing is collected. A series is
the readings of one cell and modality over time, keyed by SERIES.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetpulse.functions.modalities import (
    ALL, fallback_speed_of, is_known_raw, modality_of)
from streetpulse.functions.timefuncs import seconds_between, snap_to_minute
from streetpulse.sources.tables import READING_COLUMNS

CELL = ["data_source", "data_source_index"]
SERIES = ["data_source", "data_source_index", "modality", "measurement_type"]
SERIES_ROW = SERIES + ["timestamp"]
ROLLED_COLUMNS = ["data_source", "data_source_index", "timestamp", "modality", "count",
                  "speed", "measurement_type"]

POINT_MEASUREMENT = "point_measurement"
DEFAULT_FREQUENCY = 3600.0


def dedupe_counts(counts: DataFrame) -> DataFrame:
    """Drop rows equal on the seven reading columns, before any time rounding."""
    return counts.select(*READING_COLUMNS).dropDuplicates(READING_COLUMNS)


def snap_timestamps(readings: DataFrame) -> DataFrame:
    """Round each timestamp half up to the minute after dropping fractions of a second."""
    return readings.select(
        *[snap_to_minute(F.col(c)).alias(c) if c == "timestamp" else F.col(c)
          for c in READING_COLUMNS])


def map_modalities(readings: DataFrame) -> DataFrame:
    """Raw mode names to model modalities ('all' for null or unknown).

    A null measurement_type becomes 'count'. The raw name is kept.
    """
    return readings.select(
        "data_source", "data_source_index", "timestamp",
        modality_of(F.col("modality")).alias("modality"),
        "count", "speed",
        F.coalesce(F.col("measurement_type"), F.lit("count")).alias("measurement_type"),
        F.col("modality").alias("raw_modality"),
    )


def rollup_modalities(mapped: DataFrame) -> DataFrame:
    """Sum counts (null as 0) and average speeds per cell, modality, type and minute."""
    return (mapped.groupBy(*SERIES_ROW)
            .agg(F.sum(F.coalesce(F.col("count"), F.lit(0.0))).alias("count"),
                 F.avg("speed").alias("speed"))
            .select(*ROLLED_COLUMNS))


def spread(rows: DataFrame, *columns: str) -> DataFrame:
    """Rows dealt by `columns` over all shuffle partitions of the session.

    As the number is given, Spark merges none of them: readings are small when
    compressed, but sorting or grouping them takes many times that memory.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def clean_readings(counts: DataFrame) -> DataFrame:
    """dedupe, snap, map and roll up in one pass over the data.

    The same result as chaining the four operators, planned so that the
    de-duplication and the roll-up share one shuffle: rows are hashed on the
    roll-up key (cell, mapped modality, type, minute), which also clusters the
    exact repeats the de-duplication looks for. The minute in the key spreads a
    busy counter over many tasks.
    """
    keyed = counts.select(
        *READING_COLUMNS,
        snap_to_minute(F.col("timestamp")).alias("_minute"),
        modality_of(F.col("modality")).alias("_modality"),
        F.coalesce(F.col("measurement_type"), F.lit("count")).alias("_type"),
    )
    group = ["data_source", "data_source_index", "_modality", "_type", "_minute"]
    distinct_rows = spread(keyed, *group).dropDuplicates(READING_COLUMNS + group[2:])
    return (distinct_rows.groupBy(*group)
            .agg(F.sum(F.coalesce(F.col("count"), F.lit(0.0))).alias("count"),
                 F.avg("speed").alias("speed"))
            .select("data_source", "data_source_index",
                    F.col("_minute").alias("timestamp"), F.col("_modality").alias("modality"),
                    "count", "speed", F.col("_type").alias("measurement_type")))


def fill_speeds(rolled: DataFrame) -> DataFrame:
    """A null speed takes the modality's fallback speed; 'all' and background stay null."""
    return rolled.withColumn(
        "speed", F.coalesce(F.col("speed"), fallback_speed_of(F.col("modality"))))


def _gap_seconds() -> F.Column:
    w = Window.partitionBy(*SERIES).orderBy("timestamp")
    return seconds_between(F.col("timestamp"), F.lag("timestamp").over(w))


def frequency_column() -> F.Column:
    """Smallest gap in seconds between readings of the row's series (window form).

    Only point measurements have one; a one-reading series gets 3600 s. The
    input must hold one row per series and timestamp.
    """
    smallest = F.min(F.col("_gap")).over(Window.partitionBy(*SERIES))
    return F.when(F.col("measurement_type") == POINT_MEASUREMENT,
                  F.coalesce(smallest, F.lit(DEFAULT_FREQUENCY)))


def infer_frequency(rolled: DataFrame) -> DataFrame:
    """One row per series: its reporting interval (smallest gap), for point measurements."""
    gaps = rolled.select(*SERIES, "timestamp").withColumn("_gap", _gap_seconds())
    return (gaps.groupBy(*SERIES).agg(F.min("_gap").alias("_smallest"))
            .select(*SERIES,
                    F.when(F.col("measurement_type") == POINT_MEASUREMENT,
                           F.coalesce(F.col("_smallest"), F.lit(DEFAULT_FREQUENCY)))
                    .cast("double").alias("frequency")))


def cell_lengths(segments: DataFrame) -> DataFrame:
    """Summed segment length per cell of the street segments table."""
    return (segments.groupBy(*CELL)
            .agg(F.sum("street_segment_length").alias("cell_length")))


def attach_cell_length(counts: DataFrame, segments: DataFrame) -> DataFrame:
    """One row per counting cell with the total street length inside it (null if none)."""
    cells = counts.select(*CELL).distinct()
    return cells.join(cell_lengths(segments), CELL, "left").select(*CELL, "cell_length")


def snapshot_count() -> F.Column:
    """count / (frequency * speed) * cell_length for point measurements."""
    people = F.try_divide(F.col("count"), F.col("frequency") * F.col("speed")) * F.col("cell_length")
    return F.when(F.col("measurement_type") == POINT_MEASUREMENT, people).otherwise(F.col("count"))


def flow_to_snapshot(filled: DataFrame, frequency: DataFrame, lengths: DataFrame) -> DataFrame:
    """Passage counts to people present at an instant; other rows keep their count.

    `frequency` is infer_frequency's output and `lengths` attach_cell_length's.
    """
    joined = (filled.join(frequency, SERIES, "left")
              .join(lengths.select(*CELL, "cell_length"), CELL, "left"))
    return joined.select(*[snapshot_count().alias("count") if c == "count" else F.col(c)
                           for c in ROLLED_COLUMNS])


def network_cells(segments: DataFrame) -> DataFrame:
    return segments.select(*CELL).distinct()


def counts_on_network(counts: DataFrame, segments: DataFrame) -> DataFrame:
    """Count rows whose cell covers at least one street (exact text match)."""
    # The cells go to the counts, which are far more and carry their cell's outline.
    return counts.join(F.broadcast(network_cells(segments)), CELL, "left_semi")


def select_series(mapped: DataFrame, series: DataFrame) -> DataFrame:
    """Rows of the listed (data_source, data_source_index, modality) series."""
    keys = series.select(*CELL, "modality").distinct()
    return mapped.join(F.broadcast(keys), CELL + ["modality"], "left_semi").select(*mapped.columns)


def filter_cell_ids(counts: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep rows whose source has an id list and whose trimmed index is in it.

    `ids` holds (data_source, id); sources without ids are dropped.
    """
    wanted = ids.select("data_source", F.trim(F.col("id")).alias("_id")).distinct()
    keyed = counts.withColumn("_id", F.trim(F.col("data_source_index")))
    return keyed.join(wanted, ["data_source", "_id"], "left_semi").drop("_id")


def cell_grid_position(counts: DataFrame, height: int = 500) -> DataFrame:
    """Raster column (id div height) and row (id mod height) of numeric cell ids."""
    cells = counts.select(*CELL).distinct().where(F.col("data_source_index").rlike("^[0-9]+$"))
    ident = F.col("data_source_index").try_cast("long")
    return (cells.withColumn("_id", ident).where(F.col("_id").isNotNull())
            .select(*CELL,
                    F.floor(F.col("_id") / F.lit(height)).cast("long").alias("grid_col"),
                    F.pmod(F.col("_id"), F.lit(height)).cast("long").alias("grid_row")))


def contract_violations(counts: DataFrame, segments: DataFrame) -> DataFrame:
    """Input defects that would stop or distort a model run, one row per kind and cell.

    Kinds: unmapped_modality, point_measurement_all, single_reading,
    missing_street, missing_geometry, missing_length.
    """
    mapped = map_modalities(snap_timestamps(counts.select(*READING_COLUMNS)))
    unmapped = (mapped.where(F.col("raw_modality").isNotNull() & ~is_known_raw(F.col("raw_modality")))
                .groupBy(*CELL).agg(F.count(F.lit(1)).alias("rows"))
                .withColumn("kind", F.lit("unmapped_modality")))
    point_all = (mapped.where((F.col("measurement_type") == POINT_MEASUREMENT)
                              & (F.col("modality") == ALL))
                 .groupBy(*CELL).agg(F.count(F.lit(1)).alias("rows"))
                 .withColumn("kind", F.lit("point_measurement_all")))
    rolled = rollup_modalities(map_modalities(snap_timestamps(dedupe_counts(counts))))
    single = (rolled.where(F.col("measurement_type") == POINT_MEASUREMENT)
              .groupBy(*SERIES).agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") == 1)
              .groupBy(*CELL).agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("kind", F.lit("single_reading")))
    missing_street = (counts.join(network_cells(segments), CELL, "left_anti")
                      .groupBy(*CELL).agg(F.count(F.lit(1)).alias("rows"))
                      .withColumn("kind", F.lit("missing_street")))
    missing_geometry = (segments.where(F.col("street_segment_geometry").isNull()
                                       | F.col("street_object_geometry").isNull())
                        .groupBy(*CELL).agg(F.count(F.lit(1)).alias("rows"))
                        .withColumn("kind", F.lit("missing_geometry")))
    missing_length = (segments.where(F.col("street_segment_length").isNull()
                                     | (F.col("street_segment_length") <= 0))
                      .groupBy(*CELL).agg(F.count(F.lit(1)).alias("rows"))
                      .withColumn("kind", F.lit("missing_length")))
    parts = [unmapped, point_all, single, missing_street, missing_geometry, missing_length]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("kind", *CELL, F.col("rows").cast("long").alias("rows"))


def merge_counts(inputs: list[DataFrame], ids: DataFrame | None = None,
                 start=None, end=None) -> DataFrame:
    """Union count feeds (no deduplication), keep a time window and listed cells.

    A feed without refRoadSegment gets it as null.
    """
    from streetpulse.sources.tables import COUNTS_COLUMNS, filter_time
    out = None
    for df in inputs:
        if "refRoadSegment" not in df.columns:
            df = df.withColumn("refRoadSegment", F.lit(None).cast("long"))
        df = df.select(*COUNTS_COLUMNS)
        out = df if out is None else out.unionByName(df)
    out = filter_time(out, start, end)
    if ids is not None:
        out = filter_cell_ids(out, ids)
    return out
