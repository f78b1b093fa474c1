"""Operators on small rows built here, checked against worked examples."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from streetpulse.operators import allocation as A
from streetpulse.operators import counts as C
from streetpulse.operators import timeseries as TS
from streetpulse.operators.graph import network_components

READINGS = ("data_source string, data_source_index string, timestamp timestamp, modality string, "
            "count double, speed double, measurement_type string")
SEGMENTS = ("street_segment_id long, street_object_id long, street_segment_length double, "
            "street_object_length double, data_source string, data_source_index string, is_edge boolean, "
            "street_segment_geometry string, street_object_geometry string")
INTERSECTIONS = ("intersection_id long, street_object_id long, street_segment_id long, end_type string, "
                 "intersection_type string, is_edge boolean, geometry string")
T0 = dt.datetime(2024, 3, 5, 10, 0, 0)


def test_snap_rounds_half_up_after_dropping_fractions(spark):
    times = [T0 + dt.timedelta(seconds=29, microseconds=900000), T0 + dt.timedelta(seconds=30),
             dt.datetime(2024, 3, 5, 23, 59, 45), T0 + dt.timedelta(seconds=30, microseconds=1)]
    rows = [("area", "1", t, None, 1.0, None, None) for t in times]
    out = C.snap_timestamps(spark.createDataFrame(rows, READINGS)).collect()
    assert [r.timestamp for r in out] == [T0, T0 + dt.timedelta(minutes=1),
                                         dt.datetime(2024, 3, 6, 0, 0), T0 + dt.timedelta(minutes=1)]


def test_map_modalities_is_exact_and_case_sensitive(spark):
    raw = ["bike", "velo_od", "walk", "van", "Bike", "scooter", None]
    rows = [("loop", "1", T0, m, 1.0, None, None) for m in raw]
    out = C.map_modalities(spark.createDataFrame(rows, READINGS)).collect()
    assert [r.modality for r in out] == ["bike_density", "bike_density", "pedestrian_density",
                                         "mot_density", "all", "all", "all"]
    assert {r.measurement_type for r in out} == {"count"}


def test_upsample_example(spark):
    minutes, counts = [0, 7, 10, 22], [0.0, 100.0, 10.0, 50.0]
    rows = [("area", "1", T0 + dt.timedelta(minutes=m), "all", c, 1.5, "count")
            for m, c in zip(minutes, counts)]
    out = TS.upsample_counts(spark.createDataFrame(rows, READINGS)).orderBy("timestamp").collect()
    got = [(int((r.timestamp - T0).total_seconds() // 60), r["count"]) for r in out]
    assert got == [(0, 0.0), (5, 5.0), (7, 100.0), (10, 10.0), (15, 10.0), (20, 10.0), (22, 50.0)]
    assert [r.speed for r in out] == [1.5, None, 1.5, 1.5, None, None, 1.5]


def test_interpolate_fills_inner_gaps_only(spark):
    rows = [("area", "1", T0 + dt.timedelta(minutes=m), "all", c, None, "count")
            for m, c in [(0, None), (5, 10.0), (10, None), (20, 40.0), (25, None)]]
    out = TS.interpolate_gaps(spark.createDataFrame(rows, READINGS)).orderBy("timestamp").collect()
    assert [r["count"] for r in out] == [None, 10.0, 20.0, 40.0, None]


def _segments(spark, rows):
    return spark.createDataFrame(rows, SEGMENTS)


def test_allocation_example(spark):
    segs = _segments(spark, [(1, 11, 100.0, 100.0, "loop", "7", False, None, None),
                             (2, 12, 300.0, 300.0, "loop", "7", False, None, None)])
    weights = spark.createDataFrame([(11, "bike_density", 3.0), (12, "bike_density", 1.0)],
                                    "street_object_id long, modality string, weight double")
    prepared = spark.createDataFrame([("loop", "7", "bike_density", "count", T0, 60.0)],
                                     "data_source string, data_source_index string, modality string, "
                                     "measurement_type string, timestamp timestamp, count double")
    out = A.allocate_counts(prepared, A.street_cell_lengths(segs), weights).collect()
    targets = {r.street_object_id: r.target for r in out}
    assert targets == pytest.approx({11: 0.3, 12: 0.1})


def test_network_components(spark):
    segs = _segments(spark, [
        (1, 1, 10.0, 10.0, "area", "A", False, None, None),
        (2, 2, 10.0, 10.0, "area", "B", False, None, None),
        (3, 3, 10.0, 10.0, "area", "B", True, None, None),
        (4, 4, 10.0, 10.0, "area", "C", False, None, None),
        (5, 5, 10.0, 10.0, "area", "B", False, None, None)])
    inter = spark.createDataFrame([
        (100, 1, 1, "end", "physical", False, "POINT (0 0)"),
        (100, 2, 2, "start", "physical", False, "POINT (0 0)"),
        (200, 4, 4, "end", "virtual", False, "POINT (1 1)"),
        (200, 5, 5, "start", "virtual", False, "POINT (1 1)")], INTERSECTIONS)
    out = {r.street_object_id: r for r in network_components(inter, segs).collect()}
    assert {k: v.component for k, v in out.items()} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5}
    assert [out[k].lone for k in (1, 2, 3, 4, 5)] == [False, False, True, True, True]
    assert [out[k].free for k in (1, 2, 3, 4, 5)] == [None, None, True, False, False]
    # cell B links 2, 3 and 5 into the problem of 1 and 2
    assert {k: v.problem for k, v in out.items()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 1}


def test_dedupe_keeps_sub_second_readings_apart(spark):
    rows = [("area", "1", T0, "all", 1.0, None, None), ("area", "1", T0, "all", 1.0, None, None),
            ("area", "1", T0 + dt.timedelta(milliseconds=5), "all", 1.0, None, None)]
    assert C.dedupe_counts(spark.createDataFrame(rows, READINGS)).count() == 2


def test_blend_is_length_squared_weighted(spark):
    rows = spark.createDataFrame([("a", "1", "all", T0, 11, "bike_density", 10.0, 1.0),
                                  ("b", "2", "all", T0, 11, "bike_density", 30.0, 2.0)],
                                 "data_source string, data_source_index string, counted_modality string, "
                                 "timestamp timestamp, street_object_id long, modality string, "
                                 "length double, target double")
    r = A.blend_targets(rows).collect()[0]
    assert r.a == pytest.approx(1000.0)
    assert r.estimate == pytest.approx((100 * 1.0 + 900 * 2.0) / 1000.0)
