"""The preparation job: raw counts to clean snapshot counts on a five-minute grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetpulse.functions.timefuncs import utc_date
from streetpulse.operators import counts as C
from streetpulse.operators import timeseries as TS
from streetpulse.session import output_dir
from streetpulse.sources.tables import read_counts, read_table, write_by_day

PREPARED_COLUMNS = ["data_source", "data_source_index", "modality", "measurement_type",
                    "timestamp", "count"]


def snapshots(rolled: DataFrame, segments: DataFrame) -> DataFrame:
    """Rolled-up readings as people present at an instant; each series' frequency is found in the same pass."""
    # By cell, which serves the join and all windows over a series.
    with_length = C.spread(C.fill_speeds(rolled), *C.CELL).join(C.cell_lengths(segments), C.CELL, "left")
    with_freq = (with_length.withColumn("_gap", C._gap_seconds())
                 .withColumn("frequency", C.frequency_column()))
    return with_freq.select(*[C.snapshot_count().alias("count") if c == "count" else F.col(c)
                              for c in C.ROLLED_COLUMNS])


def prepare(counts: DataFrame, segments: DataFrame, step_seconds: int = TS.STEP_SECONDS,
            series: DataFrame | None = None) -> DataFrame:
    """dedupe, snap, map, roll up, (select series), fill speeds, infer frequency,
    attach cell length, convert to snapshots, interpolate and upsample.

    The cells are restricted to those covering a street first: every step works
    within one cell, so filtering early changes no value and saves the work.
    """
    on_network = C.counts_on_network(counts, segments)
    rolled = C.clean_readings(on_network)
    if series is not None:
        rolled = C.select_series(rolled, series)
    gridded = TS.upsample_counts(TS.interpolate_gaps(snapshots(rolled, segments)), step_seconds)
    return gridded.select(*PREPARED_COLUMNS)


def prepare_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prepared counts of the tables in `tables_dir`.

    Writes them partitioned by UTC day under `out_dir/prepared_counts` and the
    input defects under `out_dir/contract_violations` (default `out_dir`: a
    fresh folder below the shared folder), and returns the written counts.
    """
    counts = read_counts(spark, tables_dir)
    segments = read_table(spark, tables_dir, "street_segments")
    prepared = prepare(counts, segments)
    out_dir = output_dir(spark, out_dir, "prepared")
    write_prepared(prepared, f"{out_dir}/prepared_counts")
    C.contract_violations(counts, segments).write.mode("overwrite") \
        .parquet(f"{out_dir}/contract_violations")
    return spark.read.parquet(f"{out_dir}/prepared_counts").select(*PREPARED_COLUMNS)


def write_prepared(prepared: DataFrame, path: str) -> None:
    write_by_day(prepared.withColumn("day", utc_date(F.col("timestamp"))), path)
