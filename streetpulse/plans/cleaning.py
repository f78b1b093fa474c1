"""Jobs over the count tables: each step of the preparation chain on its own.

Every job takes a Spark session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streetpulse.operators import counts as C
from streetpulse.operators import timeseries as TS
from streetpulse.plans.preparation import prepare, snapshots
from streetpulse.session import output_dir
from streetpulse.sources.tables import read_counts, read_table, read_written_counts, write_counts


def _counts(spark, d):
    return read_counts(spark, d)


def _segments(spark, d):
    return read_table(spark, d, "street_segments")


def ingest_counts(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Raw count rows read by column name into the canonical schema, written as the
    counts table partitioned by UTC day (a rerun replaces the same days), and
    returned as written."""
    counts = _counts(spark, tables_dir)
    out_path = output_dir(spark, out_path, "counts")
    write_counts(counts, out_path)
    return read_written_counts(spark, out_path, counts.columns)


def dedupe_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.dedupe_counts(_counts(spark, tables_dir))


def snap_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.snap_timestamps(_counts(spark, tables_dir))


def map_modalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    from streetpulse.sources.tables import READING_COLUMNS
    return C.map_modalities(_counts(spark, tables_dir).select(*READING_COLUMNS))


def rolled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_readings(_counts(spark, tables_dir))


def rollup_modalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolled(spark, tables_dir)


def fill_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.fill_speeds(rolled(spark, tables_dir))


def infer_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.infer_frequency(rolled(spark, tables_dir))


def attach_cell_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.attach_cell_length(_counts(spark, tables_dir), _segments(spark, tables_dir))


def _snapshots(spark, tables_dir):
    return snapshots(rolled(spark, tables_dir), _segments(spark, tables_dir))


def flow_to_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _snapshots(spark, tables_dir)


def interpolate_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TS.interpolate_gaps(_snapshots(spark, tables_dir))


def upsample_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TS.upsample_counts(TS.interpolate_gaps(_snapshots(spark, tables_dir)))


def counts_on_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.counts_on_network(_counts(spark, tables_dir), _segments(spark, tables_dir))


def contract_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.contract_violations(_counts(spark, tables_dir), _segments(spark, tables_dir))


def cell_grid_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.cell_grid_position(_counts(spark, tables_dir))


def prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare(_counts(spark, tables_dir), _segments(spark, tables_dir))


def assign_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TS.assign_batches(prepared(spark, tables_dir))


def step_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TS.step_schedule(TS.assign_batches(prepared(spark, tables_dir)))


def select_series(spark: SparkSession, tables_dir: str, series: DataFrame | None = None) -> DataFrame:
    """Rows of chosen series; by default the series of the loop counters' bike readings."""
    from pyspark.sql import functions as F
    mapped = map_modalities(spark, tables_dir)
    if series is None:
        series = mapped.where((F.col("data_source") == "loop") & (F.col("modality") == "bike_density")) \
            .select("data_source", "data_source_index", "modality").distinct()
    return C.select_series(mapped, series)


def merge_counts(spark: SparkSession, tables_dir: str, ids: DataFrame | None = None,
                 start=None, end=None, out_path: str | None = None) -> DataFrame:
    """Union of the count feeds in the folder, within bounds and listed cells,
    written as one count file (default: a fresh folder below the shared folder)."""
    merged = C.merge_counts([_counts(spark, tables_dir)], ids, start, end)
    out_path = output_dir(spark, out_path, "merged-counts")
    write_counts(merged, out_path)
    return read_written_counts(spark, out_path, merged.columns)


# Reference SQL (DuckDB, one view per table) stating what some of these jobs return;
# the tests compare the jobs with it.

DEDUPE_COUNTS_SQL = """
SELECT DISTINCT data_source, "index" AS data_source_index, "timestamp", modality,
       CASE WHEN isnan("count") THEN NULL ELSE "count" END AS "count",
       CASE WHEN isnan(speed) THEN NULL ELSE speed END AS speed, measurement_type
FROM sensor_counts
"""

SNAP_TIMESTAMPS_SQL = """
SELECT data_source, "index" AS data_source_index,
       to_timestamp(floor((floor(epoch_us("timestamp") / 1000000) + 30) / 60) * 60) AS "timestamp",
       modality,
       CASE WHEN isnan("count") THEN NULL ELSE "count" END AS "count",
       CASE WHEN isnan(speed) THEN NULL ELSE speed END AS speed,
       measurement_type
FROM sensor_counts
"""

MAP_MODALITIES_SQL = """
SELECT data_source, "index" AS data_source_index, "timestamp",
       CASE WHEN modality IN ('bike', 'velo_od') THEN 'bike_density'
            WHEN modality IN ('pedestrian', 'walk') THEN 'pedestrian_density'
            WHEN modality IN ('car', 'truck', 'publicTransport', 'lorry', 'heavy', 'public_transport',
                              'motorized', 'bus', 'van') THEN 'mot_density'
            ELSE 'all' END AS modality,
       CASE WHEN isnan("count") THEN NULL ELSE "count" END AS "count",
       CASE WHEN isnan(speed) THEN NULL ELSE speed END AS speed,
       coalesce(measurement_type, 'count') AS measurement_type,
       modality AS raw_modality
FROM sensor_counts
"""

ATTACH_CELL_LENGTH_SQL = """
SELECT c.data_source, c.data_source_index, s.cell_length
FROM (SELECT DISTINCT data_source, "index" AS data_source_index FROM sensor_counts) c
LEFT JOIN (SELECT data_source, data_source_index, sum(street_segment_length) AS cell_length
           FROM street_segments GROUP BY data_source, data_source_index) s
  ON s.data_source = c.data_source AND s.data_source_index = c.data_source_index
"""

COUNTS_ON_NETWORK_SQL = """
SELECT data_source, "index" AS data_source_index, "timestamp", modality,
       CASE WHEN isnan("count") THEN NULL ELSE "count" END AS "count",
       CASE WHEN isnan(speed) THEN NULL ELSE speed END AS speed, measurement_type, refRoadSegment, locationrange
FROM sensor_counts c
WHERE EXISTS (SELECT 1 FROM street_segments s
              WHERE s.data_source = c.data_source AND s.data_source_index = c."index")
"""

# Raw mode names to model modalities, as SQL: bike and velo_od are bikes; pedestrian
# and walk pedestrians; car, truck, publicTransport, lorry, heavy, public_transport,
# motorized, bus and van motorised traffic; anything else counts all modes.
MODE_CASE_SQL = """CASE WHEN modality IN ('bike', 'velo_od') THEN 'bike_density'
            WHEN modality IN ('pedestrian', 'walk') THEN 'pedestrian_density'
            WHEN modality IN ('car', 'truck', 'publicTransport', 'lorry', 'heavy', 'public_transport',
                              'motorized', 'bus', 'van') THEN 'mot_density'
            ELSE 'all' END"""

ROLLUP_MODALITIES_SQL = f"""
WITH d AS (
  SELECT DISTINCT data_source, "index" AS data_source_index, "timestamp", modality,
         CASE WHEN isnan("count") THEN NULL ELSE "count" END AS "count",
         CASE WHEN isnan(speed) THEN NULL ELSE speed END AS speed, measurement_type
  FROM sensor_counts),
s AS (
  SELECT data_source, data_source_index,
         to_timestamp(floor((floor(epoch_us("timestamp") / 1000000) + 30) / 60) * 60) AS "timestamp",
         {MODE_CASE_SQL} AS modality,
         "count", speed, coalesce(measurement_type, 'count') AS measurement_type
  FROM d)
SELECT data_source, data_source_index, "timestamp", modality, sum(coalesce("count", 0)) AS "count",
       avg(speed) AS speed, measurement_type
FROM s
GROUP BY data_source, data_source_index, "timestamp", modality, measurement_type
"""

FILL_SPEEDS_SQL = f"""
WITH r AS ({ROLLUP_MODALITIES_SQL})
SELECT data_source, data_source_index, "timestamp", modality, "count",
       coalesce(speed, CASE modality WHEN 'bike_density' THEN 4.17 WHEN 'pedestrian_density' THEN 1.39
                                     WHEN 'mot_density' THEN 8.33 END) AS speed,
       measurement_type
FROM r
"""

INFER_FREQUENCY_SQL = f"""
WITH r AS ({ROLLUP_MODALITIES_SQL}),
t AS (SELECT DISTINCT data_source, data_source_index, modality, measurement_type, "timestamp" FROM r),
g AS (SELECT *, epoch("timestamp") - epoch(lag("timestamp") OVER (
        PARTITION BY data_source, data_source_index, modality, measurement_type ORDER BY "timestamp")) AS gap
      FROM t)
SELECT data_source, data_source_index, modality, measurement_type,
       CASE WHEN measurement_type = 'point_measurement' THEN CAST(coalesce(min(gap), 3600) AS DOUBLE) END
         AS frequency
FROM g
GROUP BY data_source, data_source_index, modality, measurement_type
"""
