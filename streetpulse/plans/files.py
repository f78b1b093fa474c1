"""Jobs that take in exchanged files: the CSV tables of a model run and GeoJSON features."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetpulse.session import output_dir
from streetpulse.sources import files as R


def load_model_files(spark: SparkSession, files_dir: str, out_path: str | None = None) -> DataFrame:
    """Read the four CSV tables of a model run, write them typed, and report what each column holds.

    `files_dir` has one CSV file or folder per table, `<table>.csv`. Below `out_path`, each table is written as
    `<table>.parquet` and the rows that do not fit its types as `rejected/<table>`.
    """
    out_path = output_dir(spark, out_path, "model-files")
    reports = []
    for name, schema in R.MODEL_FILES.items():
        rows, rejected = R.read_csv(spark, f"{files_dir}/{name}.csv", schema)
        rows.write.mode("overwrite").parquet(f"{out_path}/{name}.parquet")
        rejected.write.mode("overwrite").parquet(f"{out_path}/rejected/{name}")
        reports.append(R.column_report(spark.read.parquet(f"{out_path}/{name}.parquet").drop("row_id"), name))
    return reduce(DataFrame.unionByName, reports)


def read_features(spark: SparkSession, files: str, out_path: str | None = None) -> DataFrame:
    """One row per feature of all GeoJSON files; files that are no feature collection are copied below `out_path`."""
    features, rejected = R.read_features(spark, files)
    rejected.withColumn("read_at", F.current_timestamp()).write.mode("overwrite").parquet(output_dir(spark, out_path, "rejected-features"))
    return features
