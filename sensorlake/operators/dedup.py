"""Repeated deliveries: latest copy per reading, exact resends, corrections.

Keys are (sensor_id, timestamp), which spread even the busiest sensor over
many reducers. "Latest" is the maximum of a struct ordered by arrival time
and then value; Spark orders NaN above every number, which is the tie rule
the silver layer uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

READING_KEY = ("sensor_id", "timestamp")


def latest_per_key(valid: DataFrame, key=READING_KEY, with_copies: bool = False) -> DataFrame:
    """One row per key: the latest ``arrived_at``, ties to the larger value.

    ``valid`` holds parsed readings with ``arrived_at``, ``value`` and, where
    it is wanted, ``file_name``. Rows with a null key component are dropped first; such
    readings can never be matched to a stored row.
    """
    keyed = valid
    for k in key:
        keyed = keyed.where(F.col(k).isNotNull())
    file_name = ["file_name"] if "file_name" in valid.columns else []
    aggs = [F.max(F.struct("arrived_at", "value", *file_name)).alias("_latest")]
    if with_copies:
        aggs.append(F.count(F.lit(1)).alias("copies"))
    out = keyed.groupBy(*key).agg(*aggs)
    cols = [*key, "_latest.value", *[f"_latest.{c}" for c in file_name], "_latest.arrived_at"]
    if with_copies:
        cols.append("copies")
    return out.select(*cols)


def exact_duplicates(raw: DataFrame, fields=("timestamp", "sensor_id", "value")) -> DataFrame:
    """Groups of identical raw texts delivered two or more times, with file counts."""
    return (
        raw.groupBy(*fields)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("file_name").alias("files"),
        )
        .where(F.col("copies") >= 2)
    )


def corrected_readings(valid_timed: DataFrame) -> DataFrame:
    """Readings delivered with two or more distinct values over time.

    First pass: one row per (key, value) with its earliest and latest
    arrival. Second pass: per key, the number of versions, the value of the
    earliest arrival (ties to the smaller value) and of the latest arrival
    (ties to the larger value).
    """
    per_value = valid_timed.groupBy("sensor_id", "timestamp", "value").agg(
        F.min("arrived_at").alias("_first_at"),
        F.max("arrived_at").alias("_last_at"),
    )
    per_key = per_value.groupBy("sensor_id", "timestamp").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(F.struct("_first_at", "value")).alias("_first"),
        F.max(F.struct("_last_at", "value")).alias("_last"),
    )
    return per_key.where(F.col("versions") >= 2).select(
        "sensor_id",
        "timestamp",
        "versions",
        F.col("_first.value").alias("first_value"),
        F.col("_last.value").alias("last_value"),
        F.col("_first._first_at").alias("first_arrival"),
        F.col("_last._last_at").alias("last_arrival"),
    )
