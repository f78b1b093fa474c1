"""Outages in streams, repeated series, far-off shapes, overlapping cells, row numbers and rewritten days."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from streetpulse.functions import geometry as G
from streetpulse.functions.ranking import with_global_index
from streetpulse.operators.graph import forest_roots
from streetpulse.sources.tables import write_by_day

T0 = dt.datetime(2024, 3, 5)
SEGMENTS = ("street_segment_id long, street_object_id long, street_segment_length double, street_object_length double, "
            "data_source string, data_source_index string, street_object_geometry string")
PREPARED = ("data_source string, data_source_index string, modality string, measurement_type string, "
            "timestamp timestamp, count double")


def test_area_and_centroid_far_from_the_origin(spark):
    x, y, d = 4.40, 51.21, 1e-5
    shape = f"POLYGON (({x} {y}, {x + d} {y}, {x + d} {y + d}, {x} {y + d}, {x} {y}))"
    g = spark.createDataFrame([(shape,)], "w string").select(G.parse_wkt(F.col("w")).parts.alias("p")) \
        .select(G.polygon_area(F.col("p")).alias("area"), G.polygon_centroid(F.col("p")).alias("c")).first()
    assert g.area == pytest.approx((x + d - x) * (y + d - y), rel=1e-9)
    assert (g.c.x, g.c.y) == pytest.approx((x + d / 2, y + d / 2), abs=1e-12)


def test_row_numbers_follow_the_order(spark, tmp_path):
    from streetpulse.session import shared_dir
    shared_dir(spark)
    rows = with_global_index(spark.range(5_000).select((F.col("id") * 7919 % 5_000).alias("v")), ["v"]).collect()
    assert len(rows) == 5_000 and all(r.v == r._gidx for r in rows)


def test_a_rerun_replaces_only_its_days(spark, tmp_path):
    rows = lambda *x: spark.createDataFrame(list(x), "day string, v long")
    write_by_day(rows(("2024-03-05", 1), ("2024-03-05", 2), ("2024-03-06", 3)), str(tmp_path / "t"))
    write_by_day(rows(("2024-03-06", 4)), str(tmp_path / "t"))
    assert sorted(r.v for r in spark.read.parquet(str(tmp_path / "t")).collect()) == [1, 2, 4]


def test_chains_of_parents_end_at_their_root(spark):
    from streetpulse.session import shared_dir
    shared_dir(spark)
    parents = [(i, i - 1) for i in range(1, 40)] + [(i, 100) for i in range(101, 110)] + [(205, 203), (203, -7)]
    found = forest_roots(spark.createDataFrame(parents, "node long, parent long")).collect()
    assert {r.node: r.label for r in found} == {n: 0 if n < 40 else 100 if n < 110 else -7 for n, _ in parents}
    assert not forest_roots(spark.createDataFrame([], "node long, parent long")).collect()
