"""Zones cut from overlapping shapes, what lies in them, and exchanged CSV and GeoJSON files.

All shapes, streets and file contents are made up for the tests.
"""

from __future__ import annotations

import collections
import datetime as dt
import json
import os

import numpy as np
import pytest

from streetpulse.functions.geometry import parse_wkt_python
from streetpulse.sources import files as R

SHAPES = "zone_id long, role string, geometry string"
COUNTS = ("data_source string, data_source_index string, timestamp timestamp, modality string, count double, speed double, "
          "measurement_type string, refRoadSegment long, locationrange string")


@pytest.fixture(scope="module", autouse=True)
def shared(spark):
    from streetpulse.session import shared_dir
    shared_dir(spark)


def box(x0, y0, x1, y1):
    return f"POLYGON (({x0} {y0}, {x1} {y0}, {x1} {y1}, {x0} {y1}, {x0} {y0}))"


RING = "POLYGON ((3 0, 6 0, 6 3, 3 3, 3 0), (4 1, 4 2, 5 2, 5 1, 4 1))"


def inside(x, y, parts):
    """Even-odd test of many points."""
    found = np.zeros(len(x), dtype=bool)
    for part in parts:
        crossed = np.zeros(len(x), dtype=int)
        for ring in part:
            for (ax, ay), (bx, by) in zip(ring, ring[1:]):
                if ay != by:
                    crossed += ((ay > y) != (by > y)) & (x < ax + (bx - ax) * (y - ay) / (by - ay))
        found |= crossed % 2 == 1
    return found


CELLS = [("area", "1", box(0, 0, 1, 1)), ("area", "2", box(1, 0, 2, 1)), ("area", "3", box(0, 1, 1, 2)), ("area", "4", box(1, 1, 2, 2)),
         ("area", "5", RING), ("area", "far", box(9, 9, 10, 10)),
         ("loop", "shared border", "LINESTRING (1 0.2, 1 0.8)"), ("loop", "outer border", "LINESTRING (0 0.2, 0 0.8)"),
         ("loop", "across two", "LINESTRING (0.2 0.2, 1.8 0.7)"), ("loop", "leaves", "LINESTRING (0.2 0.2, 2.8 0.2)"),
         ("loop", "border, then in", "LINESTRING (0 0, 0 1, 0.5 0.5)"), ("loop", "over the hole", "LINESTRING (3.5 1.5, 5.5 1.5)"),
         ("loop", "parts in", "MULTILINESTRING ((0.2 0.2, 0.3 0.3), (1.2 0.2, 1.3 0.3))"),
         ("loop", "one part out", "MULTILINESTRING ((0.2 0.2, 0.3 0.3), (2.2 0.2, 2.3 0.3))"),
         ("tube", "in", "POINT (0.5 0.5)"), ("tube", "shared corner", "POINT (1 1)"), ("tube", "outer border", "POINT (0 0.5)"),
         ("square", "over four", box(.5, .5, 1.5, 1.5)), ("square", "all four", box(0, 0, 2, 2)), ("square", "around the hole", box(3.5, .5, 5.5, 2.5)),
         ("square", "beside the hole", box(3, 0, 3.9, 3)), ("square", "in the hole", box(4.2, 1.2, 4.8, 1.8))]
ALWAYS = {"across two", "border, then in", "parts in", "in", "shared border"}


def counts(spark):
    rows = [(source, index, dt.datetime(2024, 3, 5), None, 1.0, None, None, None, shape) for source, index, shape in CELLS]
    return spark.createDataFrame(rows + rows[6:7], COUNTS)


def test_csv_columns_are_found_by_name_and_misfits_set_aside(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text('count,extra,index,timestamp\n'
                    '1.5,x," 007 ",2024-03-05T10:00:00.123456Z\n'
                    'NaN,,"a, ""b""\r\nÇ ",\n'
                    '-0.0,,"",2024-03-05T10:00:00Z\n'
                    'many,,b,2024-03-05T10:00:00Z\n'
                    '1,2\n', newline="")
    rows, bad = R.read_csv(spark, str(path), "index string, timestamp timestamp, count double")
    assert [tuple(r) for r in rows.collect()] == [
        (" 007 ", dt.datetime(2024, 3, 5, 10, 0, 0, 123456), 1.5), ('a, "b"\r\nÇ ', None, None), (None, dt.datetime(2024, 3, 5, 10), 0.0)]
    assert sorted(r.reason for r in bad.collect()) == ["count", "number of fields"]
    report = {r.column: tuple(r)[2:] for r in R.column_report(rows.unionByName(rows), "t").collect()}
    assert report == {"index": (6, 4, 2), "timestamp": (6, 4, 2), "count": (6, 4, 2)}
    with pytest.raises(ValueError, match="speed"):
        R.read_csv(spark, str(path), "speed double")
