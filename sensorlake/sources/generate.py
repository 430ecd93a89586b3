"""Synthetic sensor data for demos and load tests, generated on the executors.

Readings form a regular grid: every sensor reports every ``every_minutes``
for ``steps`` steps from ``start``. Values are uniform between 20 and 30
with two decimals, drawn from a hash of (seed, sensor, step) rather than
``rand()``, so the output does not depend on how Spark partitions the work.
Timestamps are the text ``yyyy-MM-dd HH:mm:ss`` (UTC), as landing files
carry them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FIRST_SENSOR_ID = 1001


def sensor_config(spark: SparkSession, sensors: int, first_id: int = FIRST_SENSOR_ID) -> DataFrame:
    """One dimension row per sensor: temp_sensor_<n>, Temperature, Celsius."""
    ids = spark.range(sensors).select((F.col("id") + F.lit(first_id)).alias("sensor_id"))
    return ids.select(
        F.concat(F.lit("temp_sensor_"), F.col("sensor_id").cast("string")).alias("sensor_name"),
        "sensor_id",
        F.lit("Temperature").alias("sensor_type"),
        F.lit("Celsius").alias("unit"),
    )


def readings(
    spark: SparkSession,
    sensors: int,
    start: dt.datetime,
    steps: int,
    every_minutes: int = 15,
    seed: int = 0,
    first_id: int = FIRST_SENSOR_ID,
) -> DataFrame:
    """``sensors * steps`` readings: timestamp text, sensor_id, value (2 decimals, 20 to 30)."""
    if start.tzinfo is None:
        start = start.replace(tzinfo=dt.timezone.utc)
    start_us = int(start.timestamp()) * 1_000_000 + start.microsecond
    grid = spark.range(sensors * steps).select(
        (F.col("id") % F.lit(sensors) + F.lit(first_id)).alias("sensor_id"),
        (F.col("id") / F.lit(sensors)).cast("long").alias("step"),
    )
    at = F.timestamp_micros(F.lit(start_us) + F.col("step") * F.lit(every_minutes * 60_000_000))
    # date_format renders in the session zone; shifting by that zone first
    # yields the UTC wall-clock text.
    zone = spark.conf.get("spark.sql.session.timeZone")
    text = F.date_format(F.to_utc_timestamp(at, zone), "yyyy-MM-dd HH:mm:ss")
    draw = F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(seed), "sensor_id", "step")), 1, 8), 16, 10).cast("long")
    value = (F.lit(2000) + draw % F.lit(1001)).cast("double") / F.lit(100.0)
    return grid.select(text.alias("timestamp"), "sensor_id", value.alias("value"))
