"""Jobs that check stored model runs: implied counts, residuals, slacks, comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streetpulse.operators import allocation as A
from streetpulse.operators import diagnostics as D
from streetpulse.operators.graph import network_components as components_of
from streetpulse.plans.cleaning import prepared
from streetpulse.sources.tables import read_counts, read_table


def _runs(spark, d):
    return read_table(spark, d, "density_runs")


def _slacks(spark, d):
    return read_table(spark, d, "slack_runs")


def _segments(spark, d):
    return read_table(spark, d, "street_segments")


def unpivot_densities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.unpivot_densities(_runs(spark, tables_dir))


def implied_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    lengths = A.street_cell_lengths(_segments(spark, tables_dir))
    modes = A.mapped_cell_modalities(read_counts(spark, tables_dir))
    return D.implied_counts(A.unpivot_densities(_runs(spark, tables_dir)), lengths, modes)


def cell_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.cell_residuals(prepared(spark, tables_dir), implied_counts(spark, tables_dir),
                            _runs(spark, tables_dir))


def audit_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.audit_constraints(cell_residuals(spark, tables_dir), _slacks(spark, tables_dir))


def negative_slacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.negative_slacks(_slacks(spark, tables_dir))


def slack_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.slack_summary(_slacks(spark, tables_dir))


def slack_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.slack_histogram(_slacks(spark, tables_dir))


def extreme_slack_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.extreme_slack_cells(_slacks(spark, tables_dir))


def compare_runs(spark: SparkSession, tables_dir: str, run_a: str = "run_a", run_b: str = "run_b") -> DataFrame:
    return D.compare_runs(_runs(spark, tables_dir), run_a, run_b)


def scale_for_map(spark: SparkSession, tables_dir: str, run_id: str = "run_a",
                  column: str = "mot_density") -> DataFrame:
    return D.scale_for_map(_runs(spark, tables_dir), run_id, column)


def stack_runs(spark: SparkSession, tables_dir: str, n: int = 25) -> DataFrame:
    return D.stack_runs(_runs(spark, tables_dir), n)


def attach_street_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.attach_street_geometry(_runs(spark, tables_dir), _segments(spark, tables_dir))


def network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return components_of(read_table(spark, tables_dir, "intersections"), _segments(spark, tables_dir))


def conserved_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    comps = network_components(spark, tables_dir)
    return D.conserved_totals(_runs(spark, tables_dir), comps, _segments(spark, tables_dir))


def read_densities(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    from streetpulse.sources.tables import filter_time
    return filter_time(_runs(spark, tables_dir), start, end)


def write_results(spark: SparkSession, tables_dir: str, run_id: str = "run_a",
                  out_path: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Publish a stored run: densities and slacks partitioned by batch, and the
    streets table, under `out_path` (default: a fresh folder below the shared
    folder). Returns the run's densities labelled by batch."""
    from streetpulse.session import output_dir
    from streetpulse.sources.sinks import write_results as publish
    runs = _runs(spark, tables_dir)
    out_path = output_dir(spark, out_path, "results")
    return publish(runs, _slacks(spark, tables_dir), A.street_catalog(_segments(spark, tables_dir)),
                   run_id, out_path, fmt)


# Reference SQL (DuckDB, one view per table) stating what some of these jobs return;
# the tests compare the jobs with it.

UNPIVOT_DENSITIES_SQL = """
SELECT run_id, street_object_id, "timestamp", 'bg_density' AS modality, bg_density AS density FROM density_runs
UNION ALL
SELECT run_id, street_object_id, "timestamp", 'bike_density', bike_density FROM density_runs
UNION ALL
SELECT run_id, street_object_id, "timestamp", 'mot_density', mot_density FROM density_runs
UNION ALL
SELECT run_id, street_object_id, "timestamp", 'pedestrian_density', pedestrian_density FROM density_runs
"""

NEGATIVE_SLACKS_SQL = """
SELECT run_id, data_source, count(*) AS negatives, count(DISTINCT data_source_index) AS cells
FROM slack_runs
WHERE solution < -1e-9
GROUP BY run_id, data_source
"""

SLACK_SUMMARY_SQL = """
SELECT run_id, data_source, count(*) AS n, avg(solution) AS mean, stddev_samp(solution) AS std,
       min(solution) AS "min", quantile_cont(solution, 0.25) AS p25, quantile_cont(solution, 0.5) AS p50,
       quantile_cont(solution, 0.75) AS p75, max(solution) AS "max"
FROM slack_runs
WHERE solution IS NOT NULL
GROUP BY run_id, data_source
"""

COMPARE_RUNS_SQL = f"""
WITH u AS ({UNPIVOT_DENSITIES_SQL}),
a AS (SELECT street_object_id, modality, "timestamp", density FROM u WHERE run_id = 'run_a'),
b AS (SELECT street_object_id, modality, "timestamp", density FROM u WHERE run_id = 'run_b'),
j AS (
  SELECT coalesce(a.street_object_id, b.street_object_id) AS street_object_id,
         coalesce(a.modality, b.modality) AS modality,
         coalesce(a."timestamp", b."timestamp") AS "timestamp",
         a.density AS density_a, b.density AS density_b
  FROM a FULL OUTER JOIN b
    ON a.street_object_id = b.street_object_id AND a.modality = b.modality AND a."timestamp" = b."timestamp")
SELECT street_object_id, modality, "timestamp", density_a, density_b,
       CASE WHEN density_a = 0 OR density_a IS NULL OR density_b IS NULL THEN NULL
            ELSE density_b / density_a END AS ratio,
       abs(density_b - density_a) AS abs_error,
       CASE WHEN density_a = 0 THEN NULL ELSE abs(density_b - density_a) / abs(density_a) END AS rel_error,
       row_number() OVER (ORDER BY abs(density_b - density_a) DESC NULLS LAST, street_object_id, modality,
                          "timestamp") AS rank
FROM j
"""

EXTREME_SLACK_CELLS_SQL = """
WITH p AS (
  SELECT run_id, data_source, data_source_index, max(abs(solution)) AS peak
  FROM slack_runs WHERE solution IS NOT NULL
  GROUP BY run_id, data_source, data_source_index),
r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, data_source ORDER BY peak DESC, data_source_index) AS rl,
            row_number() OVER (PARTITION BY run_id, data_source ORDER BY peak ASC, data_source_index) AS rs
  FROM p)
SELECT run_id, data_source, 'largest' AS side, CAST(rl AS INT) AS rank, data_source_index, peak FROM r WHERE rl <= 3
UNION ALL
SELECT run_id, data_source, 'smallest', CAST(rs AS INT), data_source_index, peak FROM r WHERE rs <= 3
"""

SCALE_FOR_MAP_SQL = """
WITH d AS (SELECT street_object_id, "timestamp", mot_density AS value FROM density_runs WHERE run_id = 'run_a'),
s AS (SELECT min(value) AS mn, max(value) AS mx,
             quantile_cont(value, [1 / 6, 2 / 6, 3 / 6, 4 / 6, 5 / 6]) AS q FROM d)
SELECT street_object_id, "timestamp", value,
       CASE WHEN value IS NULL THEN NULL WHEN mx = mn THEN 0.0 ELSE (value - mn) / (mx - mn) END AS position,
       CASE WHEN value IS NULL THEN NULL
            ELSE CAST(1 + len(list_filter(q, lambda c: c < value)) AS INT) END AS quantile_class
FROM d, s
"""
