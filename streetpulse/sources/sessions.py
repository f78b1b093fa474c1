"""Manual tally sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SESSION_COLUMNS = ["sessionId", "objectId", "start", "end", "car", "pedestrian", "bike", "truck",
                   "publicTransport", "velo", "trafficPressure", "feedback"]


def read_sessions(tallies: DataFrame) -> DataFrame:
    """Tally sessions with their window as UTC timestamps (epoch ms, milliseconds kept)."""
    return tallies.select(
        "sessionId", "objectId",
        F.timestamp_millis(F.col("start")).alias("start"),
        F.timestamp_millis(F.col("end")).alias("end"),
        "car", "pedestrian", "bike", "truck", "publicTransport", "velo",
        "trafficPressure", "feedback")


def read_session_csv(spark, path: str, sep: str = ",") -> DataFrame:
    """Tally sessions exported as delimited text with epoch-millisecond windows.

    The ';' export of the counting app is rounded to whole seconds.
    """
    schema = ("sessionId string, objectId long, start long, end long, car long, pedestrian long, "
              "bike long, truck long, publicTransport long, velo long, trafficPressure string, "
              "feedback string")
    df = spark.read.option("header", True).option("sep", sep).schema(schema).csv(path)
    out = read_sessions(df)
    if sep == ";":
        out = out.withColumn("start", F.timestamp_seconds(F.round(F.unix_micros("start") / 1e6))) \
            .withColumn("end", F.timestamp_seconds(F.round(F.unix_micros("end") / 1e6)))
    return out
