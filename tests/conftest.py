"""Shared fixtures: a local Spark session, the table folders, DuckDB views and a
frame comparison that treats rows as a multiset."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

TABLES = ["sensor_counts", "street_segments", "intersections", "street_weights", "road_register",
          "device_map", "pass_files", "hourly_reports", "survey_points", "tally_sessions",
          "density_runs", "slack_runs"]


def data_dir(name: str) -> str:
    """A folder of tables below the test data root (TEST_DATA_DIR)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    # Python workers import the package by name.
    os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[4]").appName("streetpulse-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "shared"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = pd.to_datetime(out[c]).astype("datetime64[us]")
    return out


def _sort_key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
        return (1, "")
    if isinstance(v, (float, np.floating)):
        return (0, f"{float(v):.6e}")
    return (0, str(v))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9,
                     atol: float = 1e-9) -> None:
    """Equal as multisets of rows; floats compared with a tolerance, NaN equal to null."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = _normal(actual), _normal(expected)
    cols = list(a.columns)

    def ordered(df):
        keys = pd.DataFrame({c: df[c].map(_sort_key).map(str) for c in cols})
        return df.loc[keys.sort_values(cols).index].reset_index(drop=True)

    a, e = ordered(a), ordered(e)
    for c in cols:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").to_numpy(float)
            yv = pd.to_numeric(y, errors="coerce").to_numpy(float)
            ok = np.isclose(xv, yv, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), (c, a[~ok].head(), e[~ok].head())
        else:
            xs = [None if (v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v))) else v
                  for v in x]
            ys = [None if (v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v))) else v
                  for v in y]
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q and str(p) != str(q)]
            assert not bad, (c, [(xs[i], ys[i]) for i in bad[:5]])
