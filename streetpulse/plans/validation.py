"""Validation jobs: survey map matching, tally bands and the length-weighted score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetpulse.operators import spatial as S
from streetpulse.operators import validation as V
from streetpulse.operators.allocation import street_catalog
from streetpulse.session import output_dir
from streetpulse.sources.sessions import read_sessions as sessions_of
from streetpulse.sources.tables import read_table

SURVEY_START = "2024-03-05 06:30:00"
SURVEY_END = "2024-03-05 09:30:00"
SURVEY_SESSION = "survey"


def read_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions_of(read_table(spark, tables_dir, "tally_sessions"))


def acceptance_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.acceptance_bands(read_sessions(spark, tables_dir))


def expand_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.expand_bands(acceptance_bands(spark, tables_dir))


def rollup_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.rollup_bands(expand_bands(spark, tables_dir))


def band_hit_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.band_hit_rates(read_table(spark, tables_dir, "density_runs"), rollup_bands(spark, tables_dir))


def validation_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores per run and modality; fails, naming them, if a scored street has no length."""
    hits = band_hit_rates(spark, tables_dir)
    streets = street_catalog(read_table(spark, tables_dir, "street_segments"))
    missing = V.missing_street_lengths(hits, streets).collect()
    if missing:
        ids = ", ".join(str(r["street_object_id"]) for r in missing)
        raise ValueError(f"scored streets without a length: {ids}")
    return V.validation_score(hits, streets)


def tally_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.tally_totals(read_table(spark, tables_dir, "tally_sessions"))


def _survey(spark, d):
    return read_table(spark, d, "survey_points")


def _register(spark, d):
    return read_table(spark, d, "road_register")


def nearby_streets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of survey points and register streets within five metres."""
    return S.nearby_streets(_survey(spark, tables_dir), _register(spark, tables_dir)) \
        .select("Lat", "Long", "Streetname", "WS_OIDN", "distance")


def name_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    reg = _register(spark, tables_dir)
    return S.name_confidence(S.nearby_streets(_survey(spark, tables_dir), reg), reg) \
        .select("Lat", "Long", "Streetname", "WS_OIDN", "score", "confident")


def map_match(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Matched survey rows. Writes the share matched and the matched rows as a
    session file under `out_dir` (default: a fresh folder below the shared folder)."""
    matched = S.map_match(_survey(spark, tables_dir), _register(spark, tables_dir))
    out_dir = output_dir(spark, out_dir, "map-match")
    matched.write.mode("overwrite").parquet(f"{out_dir}/matched")
    matched = spark.read.parquet(f"{out_dir}/matched")
    S.match_share(matched).write.mode("overwrite").json(f"{out_dir}/match_share")
    V.survey_to_sessions(matched, SURVEY_START, SURVEY_END, SURVEY_SESSION) \
        .write.mode("overwrite").option("header", True).csv(f"{out_dir}/sessions")
    return matched


def survey_to_sessions(spark: SparkSession, tables_dir: str, start: str = SURVEY_START,
                       end: str = SURVEY_END, session_id: str = SURVEY_SESSION) -> DataFrame:
    return V.survey_to_sessions(map_match(spark, tables_dir), start, end, session_id)


def match_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.match_share(map_match(spark, tables_dir))


# Reference SQL (DuckDB, one view per table) for the tally totals; the tests
# compare the job with it.
TALLY_TOTALS_SQL = """
SELECT objectId,
       CAST(sum(car) AS BIGINT) AS car, CAST(sum(pedestrian) AS BIGINT) AS pedestrian,
       CAST(sum(bike) AS BIGINT) AS bike, CAST(sum(truck) AS BIGINT) AS truck,
       CAST(sum(publicTransport) AS BIGINT) AS publicTransport, CAST(sum(velo) AS BIGINT) AS velo,
       CASE WHEN sum(bike) = 0 OR sum(velo) IS NULL THEN NULL
            ELSE CAST(sum(velo) AS DOUBLE) / CAST(sum(bike) AS DOUBLE) END AS velo_ratio
FROM tally_sessions
GROUP BY objectId
"""

# Speeds (m/s) assumed for each tallied vehicle type when turning a tally into a
# density band: pedestrians 1.5, bikes 3.3, everything else 13.7 km/h.
ACCEPTANCE_BANDS_SQL = """
WITH s AS (
  SELECT sessionId, objectId, to_timestamp("start" / 1000.0) AS st, to_timestamp("end" / 1000.0) AS en,
         ("end" - "start") / 1000.0 AS dur, car, pedestrian, bike, truck, publicTransport
  FROM tally_sessions
  WHERE ("end" - "start") / 1000.0 > 295),
v AS (
  SELECT s.*, x.vt,
         CASE x.vt WHEN 'car' THEN car WHEN 'pedestrian' THEN pedestrian WHEN 'bike' THEN bike
                   WHEN 'truck' THEN truck ELSE publicTransport END AS n,
         CASE x.vt WHEN 'pedestrian' THEN 1.5 WHEN 'bike' THEN 3.3 ELSE 13.7 / 3.6 END AS sp
  FROM s, (VALUES ('car'), ('pedestrian'), ('bike'), ('truck'), ('publicTransport')) AS x(vt))
SELECT sessionId, objectId AS street_object_id, st AS "start", en AS "end", vt AS vehicle_type,
       (n / dur) / (1.5 * sp) AS lower, (n / dur) / (0.66 * sp) AS upper
FROM v
"""

EXPAND_BANDS_SQL = f"""
WITH b AS ({ACCEPTANCE_BANDS_SQL}),
m AS (
  SELECT street_object_id, vehicle_type, to_timestamp(floor(epoch_us("start") / 300000000) * 300) AS mt,
         1 AS is_start, "start" AS raw, sessionId, lower, upper FROM b
  UNION ALL
  SELECT street_object_id, vehicle_type, to_timestamp(floor(epoch_us("end") / 300000000) * 300),
         0, "end", sessionId, NULL, NULL FROM b),
w AS (
  SELECT street_object_id, vehicle_type, mt,
         arg_max(struct_pack(s := is_start, lo := lower, up := upper),
                 struct_pack(s := is_start, r := raw, id := sessionId)) AS win
  FROM m GROUP BY street_object_id, vehicle_type, mt),
g AS (
  SELECT street_object_id, vehicle_type,
         unnest(generate_series(min(mt), max(mt), INTERVAL 5 MINUTE)) AS ts
  FROM w GROUP BY street_object_id, vehicle_type)
SELECT g.street_object_id, g.vehicle_type, g.ts AS "timestamp", w.win.lo AS lower, w.win.up AS upper
FROM g ASOF JOIN w
  ON g.street_object_id = w.street_object_id AND g.vehicle_type = w.vehicle_type AND g.ts >= w.mt
WHERE w.win.s = 1
"""

ROLLUP_BANDS_SQL = f"""
WITH e AS ({EXPAND_BANDS_SQL})
SELECT "timestamp", street_object_id,
       CASE vehicle_type WHEN 'bike' THEN 'bike_density' WHEN 'pedestrian' THEN 'pedestrian_density'
                         ELSE 'mot_density' END AS modality,
       sum(lower) AS density_lower_bound, sum(upper) AS density_upper_bound
FROM e GROUP BY ALL
"""

BAND_HIT_RATES_SQL = f"""
WITH r AS ({ROLLUP_BANDS_SQL}),
u AS (
  SELECT run_id, street_object_id, "timestamp", 'bg_density' AS modality, bg_density AS density FROM density_runs
  UNION ALL SELECT run_id, street_object_id, "timestamp", 'bike_density', bike_density FROM density_runs
  UNION ALL SELECT run_id, street_object_id, "timestamp", 'mot_density', mot_density FROM density_runs
  UNION ALL SELECT run_id, street_object_id, "timestamp", 'pedestrian_density', pedestrian_density FROM density_runs)
SELECT u.run_id, u.street_object_id, u.modality, count(*) AS steps,
       avg(CASE WHEN u.density >= r.density_lower_bound AND u.density <= r.density_upper_bound THEN 1.0
                ELSE 0.0 END) AS hit_rate
FROM u JOIN r ON u."timestamp" = r."timestamp" AND u.street_object_id = r.street_object_id
             AND u.modality = r.modality
GROUP BY u.run_id, u.street_object_id, u.modality
"""

VALIDATION_SCORE_SQL = f"""
WITH h AS ({BAND_HIT_RATES_SQL}),
c AS (
  SELECT street_object_id,
         arg_min(street_object_length, street_segment_id) FILTER (WHERE street_object_length IS NOT NULL)
           AS street_object_length
  FROM street_segments GROUP BY street_object_id),
t AS (
  SELECT run_id, sum(street_object_length) AS total
  FROM (SELECT DISTINCT h.run_id, h.street_object_id, c.street_object_length
        FROM h JOIN c ON h.street_object_id = c.street_object_id)
  GROUP BY run_id),
m AS (
  SELECT h.run_id, h.modality, sum(h.hit_rate * c.street_object_length) / any_value(t.total) AS score
  FROM h JOIN c ON h.street_object_id = c.street_object_id JOIN t ON h.run_id = t.run_id
  GROUP BY h.run_id, h.modality)
SELECT run_id, modality, score FROM m
UNION ALL
SELECT run_id, 'overall', avg(score) FROM m GROUP BY run_id
"""
