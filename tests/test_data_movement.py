"""Large rows stay where they are, and estimates are made where they are needed."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from streetpulse.functions.modalities import MODALITIES
from streetpulse.operators import allocation as A
from streetpulse.operators import diagnostics as D
from streetpulse.operators import spatial as S
from streetpulse.operators.counts import clean_readings
from streetpulse.operators.spatial import distinct_cell_shapes
from streetpulse.operators.timeseries import interpolate_gaps, upsample_counts
from streetpulse.plans import cleaning
from streetpulse.plans.preparation import snapshots
from streetpulse.sources.tables import read_counts, read_table, write_counts


@pytest.fixture
def counts_dir(spark, tmp_path) -> str:
    """Count rows of two days, dealt over three files that each hold both days."""
    hours = spark.range(60).select(
        F.lit("area").alias("data_source"), (F.col("id") % 5).cast("string").alias("index"),
        F.timestamp_seconds(F.lit(1709596800) + F.col("id") * 2880).alias("timestamp"), F.lit("bike").alias("modality"),
        F.col("id").cast("double").alias("count"), F.lit(None).cast("double").alias("speed"), F.lit("count").alias("measurement_type"),
        F.lit(None).cast("long").alias("refRoadSegment"), F.lit("POLYGON ((0 0, 1 0, 1 1, 0 0))").alias("locationrange"))
    for k in range(3):
        hours.where(F.col("id") % 3 == k).coalesce(1).write.mode("append").parquet(str(tmp_path / "sensor_counts.parquet"))
    return str(tmp_path)


def _files_by_day(spark, path):
    files = spark.read.parquet(path).select("day", F.input_file_name().alias("file")).distinct()
    return {str(r.day): r["count"] for r in files.groupBy("day").count().collect()}


@pytest.fixture
def task_for_each_file(spark):
    spark.conf.set("spark.sql.files.openCostInBytes", str(128 << 20))
    yield
    spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.fixture
def no_small_tables(spark):
    """Joins are planned as for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _joins(df) -> set[str]:
    return set(re.findall(r"(\w+Join)\b", _plan(df)))


def test_ingested_counts_are_written_by_the_tasks_that_read_them(spark, counts_dir, tmp_path, task_for_each_file):
    for _ in range(2):  # a second run replaces the first
        assert cleaning.ingest_counts(spark, counts_dir, str(tmp_path / "out")).count() == 60
    assert _files_by_day(spark, str(tmp_path / "out")) == {"2024-03-05": 3, "2024-03-06": 3}


def test_written_counts_hold_each_outline_once(spark, tmp_path):
    # 2,000 outlines of 1,000 made-up characters, each in 20 rows
    outline = F.concat_ws(",", *[F.sha2((F.col("id") % 2000 * 16 + k).cast("string"), 256) for k in range(16)])
    counts = spark.range(0, 40_000, numPartitions=1).select(F.timestamp_seconds(F.lit(1709596800)).alias("timestamp"), outline.alias("locationrange"))
    write_counts(counts, str(tmp_path / "out"))
    assert sum(f.stat().st_size for f in (tmp_path / "out").rglob("*.parquet")) < 4_000_000


def test_merged_counts_are_written_by_the_tasks_that_read_them(spark, counts_dir, tmp_path, task_for_each_file):
    assert cleaning.merge_counts(spark, counts_dir, out_path=str(tmp_path / "out")).count() == 60
    assert _files_by_day(spark, str(tmp_path / "out")) == {"2024-03-05": 3, "2024-03-06": 3}


def test_counts_do_not_move_to_find_those_on_the_network(spark, small_dir, no_small_tables):
    assert _joins(cleaning.counts_on_network(spark, small_dir)) == {"BroadcastHashJoin"}


def test_counts_do_not_move_to_find_chosen_series(spark, small_dir, no_small_tables):
    assert _joins(cleaning.select_series(spark, small_dir)) == {"BroadcastHashJoin"}


def test_only_outlines_of_the_earliest_times_are_compared(spark):
    counts = spark.createDataFrame(
        [("area", "1", 20, "POINT (1 1)"), ("area", "1", 10, "POINT (3 3)"), ("area", "1", 10, "POINT (2 2)"),
         ("area", None, 10, "POINT (5 5)"), ("area", None, None, "POINT (6 6)"), ("loop", "2", 10, None), ("loop", "2", 10, "POINT (7 7)")],
        "data_source string, data_source_index string, t long, locationrange string").withColumn("timestamp", F.timestamp_seconds("t"))
    shapes = distinct_cell_shapes(counts)
    assert {(r.data_source, r.data_source_index): r.shape for r in shapes.collect()} == \
        {("area", "1"): "POINT (2 2)", ("area", None): "POINT (6 6)", ("loop", "2"): None}
    assert _joins(shapes) == {"BroadcastHashJoin"}


@pytest.fixture
def network(spark):
    """Counts of three cells, two of which share a street, with lengths and weights."""
    prepared = spark.createDataFrame(
        [("area", "1", "bike_density", "count", 0, 30.0), ("area", "1", "all", "count", 0, 10.0), ("loop", "2", "all", "count", 0, 6.0),
         ("loop", "2", "all", "count", 300, 9.0), ("loop", "3", "all", "count", 0, 9.0), ("area", "4", "all", "count", 0, 1.0)],
        "data_source string, data_source_index string, modality string, measurement_type string, t long, count double") \
        .withColumn("timestamp", F.timestamp_seconds("t"))
    lengths = spark.createDataFrame([(7, "area", "1", 10.0), (8, "area", "1", 30.0), (7, "loop", "2", 20.0), (9, "loop", "3", 0.0)],
                                    "street_object_id long, data_source string, data_source_index string, length double")
    weights = spark.createDataFrame([(s, m, 1.0 + s % 3 * k) for s in (7, 8, 9) for k, m in enumerate(MODALITIES)],
                                    "street_object_id long, modality string, weight double")
    return prepared, lengths, weights


def _moves_every_estimate(df) -> bool:
    return re.search(r"hashpartitioning\(street_object_id#\d+L?, timestamp#", _plan(df)) is not None


def test_uniform_estimate_moves_counts_instead_of_targets(network):
    estimates = A.allocate_uniform(*network[:2])
    assert not _moves_every_estimate(estimates)
    out = {(r.street_object_id, r.timestamp.minute): r.density for r in estimates.collect()}
    assert out == {(7, 0): pytest.approx((100 * 1.0 + 400 * 0.3) / 500), (8, 0): pytest.approx(1.0), (7, 5): pytest.approx(0.45)}


def test_readings_are_spread_over_all_tasks(spark, small_dir):
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rolled = clean_readings(read_counts(spark, small_dir))
    assert rolled.rdd.getNumPartitions() == tasks
    assert snapshots(rolled, read_table(spark, small_dir, "street_segments")).rdd.getNumPartitions() == tasks


def test_series_are_sorted_once_in_each_direction(spark, small_dir):
    readings = clean_readings(read_counts(spark, small_dir))
    assert len(re.findall(r"\bSort \[", _plan(upsample_counts(interpolate_gaps(readings))))) == 2


def test_street_ends_are_dealt_out_by_place(spark, monkeypatch):
    register = spark.createDataFrame([(1, "LINESTRING (0 0, 1 1)"), (2, "LINESTRING (1 1, 2 0)"), (3, "LINESTRING (5 5, 6 6)")],
                                     "WS_OIDN long, geometry string")
    found = []
    monkeypatch.setattr(S, "connected_components", lambda links: found.append(links) or links.selectExpr("src as node", "dst as label"))
    S.find_intersections(register)
    assert [tuple(r) for r in found[0].collect()] == [(3, 4)]
    assert _joins(found[0]) == {"SortMergeJoin"}


def test_outlines_are_read_by_all_tasks(spark, small_dir):
    shapes = distinct_cell_shapes(read_counts(spark, small_dir))
    assert shapes.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_densities_are_spread_over_all_tasks(spark, network):
    _, lengths, _ = network
    densities = spark.createDataFrame([("a", 7, "bike_density", 0.5), ("a", 8, "bike_density", 0.1)],
                                      "run_id string, street_object_id long, modality string, density double") \
        .withColumn("timestamp", F.timestamp_seconds(F.lit(0)))
    modes = spark.createDataFrame([("area", "1", "all")], "data_source string, data_source_index string, modality string")
    implied = D.implied_counts(densities, lengths, modes)
    assert [r.implied for r in implied.collect()] == [pytest.approx(8.0)]
    assert "REPARTITION_BY_NUM" in _plan(implied)
