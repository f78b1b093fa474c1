"""Streets of several parts against cells, and the columns of jobs that join tables."""

from __future__ import annotations

import pytest
from streetpulse.operators import spatial as S
from streetpulse.plans import cleaning, validation

CELL = "POLYGON ((0 0, 0.001 0, 0.001 0.001, 0 0.001, 0 0))"
FAR_CELL = "POLYGON ((0.003 0, 0.004 0, 0.004 0.001, 0.003 0.001, 0.003 0))"


def _cells(spark, *shapes):
    return spark.createDataFrame([("area", str(i), "polygon", s) for i, s in enumerate(shapes)],
                                 "data_source string, data_source_index string, kind string, shape string")


def test_every_part_of_a_street_is_cut(spark):
    street = "MULTILINESTRING ((0.0002 0.0005, 0.0012 0.0005), (0.0032 0.0005, 0.0037 0.0005))"
    register = spark.createDataFrame([(7, street)], "WS_OIDN long, geometry string")
    rows = S.cut_streets(register, _cells(spark, CELL, FAR_CELL)).collect()
    found = sorted((r.data_source_index, round(r.from_frac, 4), round(r.to_frac, 4)) for r in rows)
    assert found == [("0", 0.0, 0.5333), ("1", 0.6667, 1.0)]


def test_columns(spark, small_dir):
    assert validation.nearby_streets(spark, small_dir).columns == ["Lat", "Long", "Streetname", "WS_OIDN", "distance"]
    assert validation.name_confidence(spark, small_dir).columns == ["Lat", "Long", "Streetname", "WS_OIDN", "score", "confident"]
    assert cleaning.select_series(spark, small_dir).columns == cleaning.map_modalities(spark, small_dir).columns
