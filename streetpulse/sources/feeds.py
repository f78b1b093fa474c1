"""Raw sensor feeds: per-device pass files and hourly camera reports, to count rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetpulse.functions.timefuncs import floor_time
from streetpulse.sources.tables import COUNTS_COLUMNS

KMH_PER_MS = 3.6
CAMERA_MODES = ("car", "bike", "pedestrian", "heavy")


def device_of(file_name) -> F.Column:
    """Device id: the file name after its last '_', without a trailing '.json'."""
    return F.regexp_replace(F.substring_index(file_name, "_", -1), r"\.json$", "")


def read_passes(pass_files: DataFrame) -> DataFrame:
    """One row per vehicle passage of every pass file (files without data give none)."""
    rows = pass_files.select(device_of(F.col("file_name")).alias("device"),
                             F.explode("data").alias("_p"))
    return rows.select("device", F.col("_p.timestamp").try_cast("timestamp").alias("pass_time"),
                       F.col("_p.type").alias("vehicle_type"), F.col("_p.speed").alias("speed_kmh"))


def read_pass_json(spark, path: str) -> DataFrame:
    """Pass files as stored (`<date>_<device>.json`): one JSON document per file."""
    schema = "itemsCount long, data array<struct<timestamp string, type string, speed double>>"
    raw = spark.read.schema(schema).option("multiLine", True).json(path)
    return raw.select(F.col("_metadata.file_name").alias("file_name"), "itemsCount", "data")


def passes_per_device(pass_files: DataFrame) -> DataFrame:
    """Stated passes (itemsCount) and number of files per device."""
    return pass_files.groupBy(device_of(F.col("file_name")).alias("device")).agg(
        F.sum("itemsCount").cast("long").alias("items"), F.count(F.lit(1)).alias("files"))


def bucket_passes(passes: DataFrame, period_seconds: int = 300) -> DataFrame:
    """Passes and mean speed (m/s) per device and period bucket; modality is 'bike'."""
    return (passes.groupBy("device", floor_time(F.col("pass_time"), period_seconds).alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("passes"), F.avg("speed_kmh").alias("_kmh"))
            .select("device", F.lit("bike").alias("modality"), "bucket_start", "passes",
                    (F.col("_kmh") / KMH_PER_MS).alias("mean_speed")))


def passes_to_counts(buckets: DataFrame, device_map: DataFrame, register: DataFrame) -> DataFrame:
    """Buckets of mapped devices as canonical loop count rows with street and geometry."""
    mapped = buckets.join(device_map.select(F.col("index").alias("device"), "refRoadSegment"), "device", "inner")
    roads = register.select(F.col("WS_OIDN").alias("refRoadSegment"), F.col("geometry").alias("locationrange"))
    return mapped.join(roads, "refRoadSegment", "inner").select(
        F.lit("loop").alias("data_source"), F.col("device").alias("data_source_index"),
        F.col("bucket_start").alias("timestamp"), F.lit("bike").alias("modality"),
        F.col("passes").cast("double").alias("count"), F.col("mean_speed").alias("speed"),
        F.lit("point_measurement").alias("measurement_type"), "refRoadSegment", "locationrange")


def unmapped_devices(buckets: DataFrame, device_map: DataFrame, register: DataFrame) -> DataFrame:
    """Devices whose mapped street is not in the road register, with their dropped buckets."""
    mapped = buckets.join(device_map.select(F.col("index").alias("device"), "refRoadSegment"), "device", "inner")
    roads = register.select(F.col("WS_OIDN").alias("refRoadSegment"))
    return mapped.join(roads, "refRoadSegment", "left_anti").groupBy("device", "refRoadSegment") \
        .agg(F.count(F.lit(1)).alias("buckets"))


def read_hourly_reports(reports: DataFrame, start=None, end=None, segments: list | None = None) -> DataFrame:
    """One row per report element whose segment is listed and hour lies in [start, end)."""
    rows = reports.select(F.explode("report").alias("_r")).select(
        F.col("_r.segment_id").alias("segment_id"), F.col("_r.date").try_cast("timestamp").alias("hour"),
        *[F.col(f"_r.{m}").alias(m) for m in CAMERA_MODES])
    if start is not None:
        rows = rows.where(F.col("hour") >= F.lit(start).cast("timestamp"))
    if end is not None:
        rows = rows.where(F.col("hour") < F.lit(end).cast("timestamp"))
    if segments is not None:
        rows = rows.where(F.col("segment_id").isin(list(segments)))
    return rows


def camera_cells(segments: DataFrame) -> DataFrame:
    """Street and geometry of each camera cell (lowest segment id when several)."""
    cams = segments.where(F.col("data_source") == "camera")
    return cams.groupBy("data_source_index").agg(
        F.min_by(F.struct("street_object_id", "street_segment_geometry"), F.col("street_segment_id")).alias("_s")) \
        .select("data_source_index", F.col("_s.street_object_id").alias("refRoadSegment"),
                F.col("_s.street_segment_geometry").alias("locationrange"))


def _report_rows(hourly: DataFrame) -> DataFrame:
    long = hourly.unpivot(["segment_id", "hour"], list(CAMERA_MODES), "modality", "count")
    return long.select(F.lit("camera").alias("data_source"),
                       F.concat_ws("_", F.col("modality"), F.col("segment_id").cast("string")).alias("data_source_index"),
                       F.col("hour").alias("timestamp"), "modality", F.col("count").cast("double").alias("count"),
                       F.lit(None).cast("double").alias("speed"),
                       F.lit("point_measurement").alias("measurement_type"), "segment_id")


def reports_to_counts(hourly: DataFrame, segments: DataFrame) -> DataFrame:
    """Hourly reports as canonical camera count rows, one cell per raw mode and segment."""
    rows = _report_rows(hourly)
    return rows.join(camera_cells(segments), "data_source_index", "inner").select(*COUNTS_COLUMNS)


def unmapped_report_segments(hourly: DataFrame, segments: DataFrame) -> DataFrame:
    """Report cells with no camera segment row: their rows are dropped."""
    rows = _report_rows(hourly)
    return rows.join(camera_cells(segments), "data_source_index", "left_anti") \
        .groupBy("segment_id", "data_source_index").agg(F.count(F.lit(1)).alias("rows"))


def flatten_sensor_sites(sites: DataFrame) -> DataFrame:
    """One (guid, longitude, latitude) row per measuring point of each site record."""
    site = sites.select(F.explode("data").alias("_s"))
    return site.select(F.col("_s.coordinate.longitude").alias("longitude"),
                       F.col("_s.coordinate.latitude").alias("latitude"),
                       F.explode("_s.measuringPoints").alias("_m")) \
        .select(F.col("_m.guid").alias("guid"), "longitude", "latitude")


def observed_segments(registry: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Registry segments named in any snapshot's feature list."""
    named = snapshots.select(F.explode("features").alias("_f")) \
        .select(F.col("_f.properties.segment_id").alias("oidn")).distinct()
    return registry.join(named, "oidn", "left_semi")


def latest_snapshots(listing: DataFrame, now, min_age_seconds: int = 4 * 3600,
                     keep: dict | None = None, default_keep: int = 2) -> DataFrame:
    """Newest snapshot files per category from names `<ISO time>_<category>.csv`.

    Names that do not parse and files younger than `min_age_seconds` at `now`
    are skipped; `keep` gives how many to keep per category (default two,
    network files one). Each file is listed once.
    """
    from pyspark.sql import Window
    keep = {"network": 1} if keep is None else keep
    m = F.regexp_extract(F.col("name"), r"^(.+)_([A-Za-z0-9]+)\.csv$", 1)
    cat = F.regexp_extract(F.col("name"), r"^(.+)_([A-Za-z0-9]+)\.csv$", 2)
    files = listing.select("name").distinct().select("name", F.try_to_timestamp(m).alias("file_time"),
                                                     cat.alias("category"))
    files = files.where(F.col("file_time").isNotNull() & (F.col("category") != ""))
    files = files.where(F.col("file_time") <= F.lit(now).cast("timestamp") - F.expr(f"INTERVAL {min_age_seconds} SECONDS"))
    limit = F.lit(default_keep)
    for c, n in keep.items():
        limit = F.when(F.col("category") == c, F.lit(n)).otherwise(limit)
    w = Window.partitionBy("category").orderBy(F.col("file_time").desc(), F.col("name").desc())
    return files.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
