"""Readers for exchanged files: CSV tables by column name, and GeoJSON feature collections.

What does not fit is set aside with its reason instead of being dropped or stopping the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streetpulse.functions.geometry import PARTS
from streetpulse.sources.tables import RAW_COUNTS_SCHEMA

#: Columns and types of the four tables that a model run is loaded from.
MODEL_FILES = {
    "sensor_counts": T.StructType([f for f in RAW_COUNTS_SCHEMA if f.name not in ("refRoadSegment", "locationrange")]),
    "street_segments": "street_segment_id long, street_object_id long, street_segment_length double, street_object_length double, "
                       "data_source string, data_source_index string, is_edge boolean, street_segment_geometry string, "
                       "street_object_geometry string",
    "intersections": "intersection_id long, street_object_id long, street_segment_id long, end_type string, "
                     "intersection_type string, is_edge boolean, geometry string",
    "street_weights": "row_id long, WS_OIDN_left long, bike double, bus double, car double, truck double, van double, walk double",
}

#: Fields are text in double quotes where needed; a quote within them is doubled. Line breaks within quotes are kept.
CSV = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "lineSep": "\n"}

_REJECTED = "_rejected"


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> tuple[DataFrame, DataFrame]:
    """The typed rows of a CSV file or folder with headers, and those that do not fit (`value`, `reason`).

    Columns are found by name, in whatever order they stand; others are ignored, and a missing one is an error. Empty
    fields and NaN are null; other text is kept as it is. A row is set aside if it has too few or too many fields, or a
    field that its column's type cannot hold. A file with quoted line breaks cannot be split, so large tables should
    come as folders of files, all with the same header.
    """
    schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    found = spark.read.options(**CSV).csv(path).columns
    missing = [f.name for f in schema if f.name not in found]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    text = T.StructType([T.StructField(c, T.StringType()) for c in [*found, _REJECTED]])
    rows = spark.read.schema(text).options(**CSV, enforceSchema=True, columnNameOfCorruptRecord=_REJECTED).csv(path)

    filled = lambda f: F.when(F.col(f.name) != "", F.col(f.name))

    def typed(f: T.StructField) -> Column:
        value = filled(f).try_cast(f.dataType)
        return F.nanvl(value, F.lit(None).cast(f.dataType)) if isinstance(f.dataType, T.DoubleType) else value

    misfits = F.array_compact(F.array(*[F.when(filled(f).isNotNull() & filled(f).try_cast(f.dataType).isNull(), f.name) for f in schema]))
    rows = rows.withColumn("_misfits", misfits)
    whole = F.col(_REJECTED).isNull() & (F.size("_misfits") == 0)
    bad = rows.where(~whole).select(
        F.coalesce(_REJECTED, F.to_json(F.struct(*found))).alias("value"),
        F.when(F.col(_REJECTED).isNotNull(), "number of fields").otherwise(F.array_join("_misfits", ", ")).alias("reason"))
    return rows.where(whole).select(*[typed(f).alias(f.name) for f in schema]), bad


def column_report(table: DataFrame, name: str) -> DataFrame:
    """Rows, non-null values and different values of each column: file, column, rows, filled, distinct_values."""
    # Adding 0 makes -0 a 0.
    shown = lambda f: (F.col(f"`{f.name}`") + 0.0 if isinstance(f.dataType, T.DoubleType) else F.col(f"`{f.name}`")).cast("string")
    values = table.select(F.inline(F.array(*[F.struct(F.lit(f.name).alias("column"), shown(f).alias("value")) for f in table.schema])))
    report = values.groupBy("column", "value").count().groupBy("column").agg(
        F.sum("count").alias("rows"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("count"))), F.lit(0)).alias("filled"),
        F.count("value").alias("distinct_values"))
    columns = table.sparkSession.createDataFrame([(f.name,) for f in table.schema], "column string")
    return columns.join(report, "column", "left").na.fill(0).select(F.lit(name).alias("file"), "column", "rows", "filled", "distinct_values")


def _parts(kind: Column, coordinates: Column) -> Column:
    """GeoJSON coordinates as parts of rings of vertices."""
    missing = F.when(kind == "Point", 3).when(kind.isin("LineString", "MultiPoint"), 2).when(kind.isin("Polygon", "MultiLineString"), 1) \
        .when(kind == "MultiPolygon", 0)
    nested = F.from_json(F.concat(F.repeat(F.lit("["), missing), coordinates, F.repeat(F.lit("]"), missing)), "array<array<array<array<double>>>>")
    parts = F.transform(nested, lambda part: F.transform(part, lambda ring: F.transform(
        ring, lambda v: F.struct(F.get(v, 0).alias("x"), F.get(v, 1).alias("y")))))
    return F.when(kind == "MultiLineString", F.transform(parts[0], lambda line: F.array(line))) \
        .when(kind == "MultiPoint", F.transform(parts[0][0], lambda v: F.array(F.array(v)))).otherwise(parts).cast(PARTS)


def read_features(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """One row per feature of the GeoJSON files at `path`, and the files that are no feature collection (`file`, `text`).

    file is the file's name without folder and ending. properties has all property values as text: numbers as written,
    JSON null as null, lists and objects as JSON. kind is point, line or polygon, and parts has the vertices in stored
    order, x first; both are null for a feature without a readable geometry.
    """
    schema = "type string, features array<struct<properties:map<string,string>,geometry:struct<type:string,coordinates:string>>>, _broken string"
    files = spark.read.text(path, wholetext=True).select(
        F.regexp_replace("_metadata.file_name", r"\.[^.]*$", "").alias("file"), F.col("value").alias("text"),
        F.from_json("value", schema, {"columnNameOfCorruptRecord": "_broken"}).alias("c"))
    good = F.coalesce((F.col("c.type") == "FeatureCollection") & F.col("c._broken").isNull() & F.col("c.features").isNotNull(), F.lit(False))
    features = files.where(good).select("file", F.explode("c.features").alias("f")).select("file", "f.properties", "f.geometry")
    name, parts = F.col("geometry.type"), _parts(F.col("geometry.type"), F.col("geometry.coordinates"))
    kind = F.when(name.endswith("Point"), "point").when(name.endswith("LineString"), "line").when(name.endswith("Polygon"), "polygon")
    return features.withColumn("parts", parts).select(
        "file", "properties", F.when(F.col("parts").isNotNull(), kind).alias("kind"), "parts"), files.where(~good).select("file", "text")
