"""Readers for the model's tables, by name, with fixed schemas where it matters.

A folder of tables holds one Parquet dataset per table, named `<table>.parquet`.
Columns are read by name; the canonical counts schema keeps cell ids as text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streetpulse.functions.timefuncs import utc_date

# Raw count rows as the count files carry them.
RAW_COUNTS_SCHEMA = T.StructType([
    T.StructField("data_source", T.StringType()),
    T.StructField("index", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("modality", T.StringType()),
    T.StructField("count", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("measurement_type", T.StringType()),
    T.StructField("refRoadSegment", T.LongType()),
    T.StructField("locationrange", T.StringType()),
])

# The canonical counts table: `index` is renamed and kept as text.
COUNTS_COLUMNS = ["data_source", "data_source_index", "timestamp", "modality", "count",
                  "speed", "measurement_type", "refRoadSegment", "locationrange"]

# The seven columns the model reads from the counts.
READING_COLUMNS = ["data_source", "data_source_index", "timestamp", "modality", "count",
                   "speed", "measurement_type"]

DENSITY_COLUMNS = ["run_id", "street_object_id", "timestamp", "bg_density", "bike_density",
                   "mot_density", "pedestrian_density"]

#: Files that a task of `write_days_in_place` has open; with more days it sorts the rest of its rows.
OPEN_DAYS = 32


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def nan_to_null(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def canonical_counts(raw: DataFrame) -> DataFrame:
    """Raw count rows to the canonical counts schema; NaN counts and speeds become null."""
    return raw.select(
        F.col("data_source"),
        F.col("index").alias("data_source_index"),
        F.col("timestamp"),
        F.col("modality"),
        nan_to_null(F.col("count")).alias("count"),
        nan_to_null(F.col("speed")).alias("speed"),
        F.col("measurement_type"),
        F.col("refRoadSegment"),
        F.col("locationrange"),
    )


def ingest_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read count files by column name with the fixed raw schema, as canonical counts.

    Every row is kept: repeats, negative counts and unknown modes pass through.
    """
    raw = spark.read.schema(RAW_COUNTS_SCHEMA).parquet(path)
    return canonical_counts(raw)


def read_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_counts(spark, table_path(tables_dir, "sensor_counts"))


def write_by_day(df: DataFrame, path: str, day: str = "day", fmt: str = "parquet", **options) -> None:
    """Write a table partitioned by its column `day`, replacing only the days it holds.

    Rows are gathered by day first, so that a day gets few files; a busy day is split over several tasks.
    """
    df.hint("rebalance", F.col(day)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .options(**options).partitionBy(day).format(fmt).save(path)


def write_days_in_place(df: DataFrame, path: str, day: str = "day") -> None:
    """`write_by_day` for large rows: each task writes the days of its own rows side by side.

    Nothing is shuffled or sorted, but a day gets a file from every task that meets it.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    conf = df.sparkSession.conf
    before = conf.get(setting, None)
    conf.set(setting, str(OPEN_DAYS))
    try:
        # Small row groups, as those of all open files are in memory, with room for a dictionary of many outlines:
        # without one, each row would hold its own copy.
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("parquet.block.size", 32 << 20) \
            .option("parquet.dictionary.page.size", 64 << 20).option("parquet.page.size", 8 << 20) \
            .partitionBy(day).parquet(path)
    finally:
        conf.unset(setting) if before is None else conf.set(setting, before)


def write_gathered(df: DataFrame, path: str, by: str) -> None:
    """Write a table partitioned by its column `by`, whose rows already lie together, replacing only the values it holds."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("parquet.dictionary.page.size", 64 << 20) \
        .partitionBy(by).parquet(path)


def write_counts(counts: DataFrame, path: str) -> None:
    """Write canonical counts partitioned by UTC day.

    A rerun replaces the days it holds and leaves other days alone, so writing
    the same input twice adds no duplicates. The rows carry their cell's outline
    and stay where they are.
    """
    write_days_in_place(counts.withColumn("day", utc_date(F.col("timestamp"))), path)


def read_densities(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """Stored wide densities, optionally within inclusive time bounds."""
    df = spark.read.parquet(path).select(*DENSITY_COLUMNS)
    return filter_time(df, start, end)


def filter_time(df: DataFrame, start=None, end=None, col: str = "timestamp") -> DataFrame:
    """Rows with start <= time <= end; a missing bound does not filter."""
    if start is not None:
        df = df.where(F.col(col) >= F.lit(start).cast("timestamp"))
    if end is not None:
        df = df.where(F.col(col) <= F.lit(end).cast("timestamp"))
    return df


def read_written_counts(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Count rows written by `write_counts`, in their original columns."""
    return spark.read.parquet(path).select(*columns)
