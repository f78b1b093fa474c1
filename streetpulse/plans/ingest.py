"""Ingest jobs: raw sensor feeds to canonical count rows, and feature export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streetpulse.session import output_dir
from streetpulse.sources import feeds as FD
from streetpulse.sources import sinks as SK
from streetpulse.sources.tables import read_table, read_written_counts, write_counts


def read_passes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.read_passes(read_table(spark, tables_dir, "pass_files"))


def passes_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.passes_per_device(read_table(spark, tables_dir, "pass_files"))


def bucket_passes(spark: SparkSession, tables_dir: str, period_seconds: int = 300) -> DataFrame:
    return FD.bucket_passes(read_passes(spark, tables_dir), period_seconds)


def passes_to_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loop-counter count rows, written as a count file under `out_dir` (default: a
    fresh folder below the shared folder) with the devices whose street is missing
    from the register reported beside them; returns the written rows."""
    buckets = bucket_passes(spark, tables_dir)
    devices = read_table(spark, tables_dir, "device_map")
    register = read_table(spark, tables_dir, "road_register")
    rows = FD.passes_to_counts(buckets, devices, register)
    out_dir = output_dir(spark, out_dir, "passes-to-counts")
    write_counts(rows, f"{out_dir}/counts")
    FD.unmapped_devices(buckets, devices, register).write.mode("overwrite").parquet(f"{out_dir}/violations")
    return read_written_counts(spark, f"{out_dir}/counts", rows.columns)


def read_hourly_reports(spark: SparkSession, tables_dir: str, start=None, end=None,
                        segments: list | None = None) -> DataFrame:
    return FD.read_hourly_reports(read_table(spark, tables_dir, "hourly_reports"), start, end, segments)


def reports_to_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Camera count rows, written as a count file under `out_dir` (default: a fresh
    folder below the shared folder) with the report segments that have no street
    mapping reported beside them; returns the written rows."""
    hourly = read_hourly_reports(spark, tables_dir)
    segments = read_table(spark, tables_dir, "street_segments")
    rows = FD.reports_to_counts(hourly, segments)
    out_dir = output_dir(spark, out_dir, "reports-to-counts")
    write_counts(rows, f"{out_dir}/counts")
    FD.unmapped_report_segments(hourly, segments).write.mode("overwrite").parquet(f"{out_dir}/violations")
    return read_written_counts(spark, f"{out_dir}/counts", rows.columns)


def write_features(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Register streets as GeoJSON feature lines, written as one text output per run."""
    register = read_table(spark, tables_dir, "road_register")
    out_path = output_dir(spark, out_path, "features")
    SK.write_features(register, out_path)
    return spark.read.text(out_path)


# Reference SQL (DuckDB, one view per table) for the per-device totals; the tests
# compare the job with it.
PASSES_PER_DEVICE_SQL = """
SELECT regexp_replace(regexp_extract(file_name, '([^_]*)$', 1), '\\.json$', '') AS device,
       CAST(sum(itemsCount) AS BIGINT) AS items, count(*) AS files
FROM pass_files
GROUP BY 1
"""

READ_PASSES_SQL = """
SELECT regexp_replace(regexp_extract(file_name, '([^_]*)$', 1), '\\.json$', '') AS device,
       CAST(e."timestamp" AS TIMESTAMPTZ) AS pass_time, e."type" AS vehicle_type, e.speed AS speed_kmh
FROM (SELECT file_name, unnest(data) AS e FROM pass_files)
"""

BUCKET_PASSES_SQL = f"""
WITH p AS ({READ_PASSES_SQL})
SELECT device, 'bike' AS modality, to_timestamp(floor(epoch_us(pass_time) / 300000000) * 300) AS bucket_start,
       count(*) AS passes, avg(speed_kmh) / 3.6 AS mean_speed
FROM p
GROUP BY device, bucket_start
"""
