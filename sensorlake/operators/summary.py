"""Aggregations of readings per sensor and time bucket.

All of them are single ``groupBy`` aggregations: a partial (map-side)
aggregate, one shuffle on the grouping keys, and a final aggregate. Spark's
float ordering already treats NaN as larger than every number, so ``max``
turns NaN when one value is NaN, ``min`` only when all are, and ``avg`` of a
group containing NaN is NaN.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions import strip_space, is_finite, utc_day, utc_hour, utc_week

GOLD_COLUMNS = ("sensor_id", "date", "average_temperature", "max_temperature", "min_temperature")


def daily_summary(
    readings: DataFrame,
    key: str = "sensor_id",
    time: str = "timestamp",
    value: str = "value",
    bucket: Callable[[Column], Column] = utc_day,
) -> DataFrame:
    """Per sensor and day: mean as double, maximum and minimum of the values.

    Null timestamps form one group per sensor with a null date. The mean is
    per reading, not time-weighted, and not rounded.
    """
    return readings.groupBy(F.col(key), bucket(F.col(time)).alias("date")).agg(
        F.avg(F.col(value).cast("double")).alias("average_temperature"),
        F.max(value).alias("max_temperature"),
        F.min(value).alias("min_temperature"),
    )


def registered_daily_summary(valid: DataFrame, dimension: DataFrame) -> DataFrame:
    """Daily summary of validated readings whose sensor is registered.

    Registration is a semi join, so duplicate dimension rows never count a
    reading twice.
    """
    ids = dimension.select(F.col("sensor_id").try_cast("int").alias("sensor_id"))
    return daily_summary(valid.join(ids, "sensor_id", "left_semi"))


def day_bucket(readings: DataFrame, time: str = "timestamp", key: str = "sensor_id") -> DataFrame:
    """Each reading with its UTC day bucket, kept as a timestamp."""
    return readings.select(key, time, utc_day(F.col(time)).alias("date"))


def daily_summary_by_type(silver: DataFrame) -> DataFrame:
    """Per normalised sensor type and UTC day: readings, sensors, mean, max, min."""
    timed = silver.where(F.col("timestamp").isNotNull())
    return timed.groupBy(
        F.lower(strip_space("sensor_type")).alias("sensor_type"),
        utc_day(F.col("timestamp")).alias("date"),
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("sensor_id").alias("sensors"),
        F.avg(F.col("value").cast("double")).alias("average"),
        F.max("value").alias("maximum"),
        F.min("value").alias("minimum"),
    )


def hourly_summary(silver: DataFrame) -> DataFrame:
    """Per sensor and UTC hour: readings, mean, max, min."""
    return _timed_summary(silver, utc_hour(F.col("timestamp")).alias("hour"))


def weekly_sensor_summary(silver: DataFrame) -> DataFrame:
    """Per sensor and UTC week from Monday: readings, mean, max, min."""
    return _timed_summary(silver, utc_week(F.col("timestamp")).alias("week"))


def _timed_summary(silver: DataFrame, bucket: Column) -> DataFrame:
    timed = silver.where(F.col("timestamp").isNotNull())
    return timed.groupBy("sensor_id", bucket).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(F.col("value").cast("double")).alias("average"),
        F.max("value").alias("max_value"),
        F.min("value").alias("min_value"),
    )


def daily_reading_counts(silver: DataFrame) -> DataFrame:
    """Per sensor and UTC day: readings, distinct times, first and last reading."""
    timed = silver.where(F.col("timestamp").isNotNull())
    return timed.groupBy("sensor_id", utc_day(F.col("timestamp")).alias("date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("timestamp").alias("distinct_times"),
        F.min("timestamp").alias("first_reading"),
        F.max("timestamp").alias("last_reading"),
    )


def nan_readings_report(silver: DataFrame) -> DataFrame:
    """Sensor-days holding NaN values, with NaN and total row counts."""
    nan = F.isnan(F.col("value"))
    return (
        silver.groupBy("sensor_id", utc_day(F.col("timestamp")).alias("date"))
        .agg(
            F.count(F.when(nan, F.lit(1))).alias("nan_rows"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("nan_rows") > 0)
    )


def value_histogram(silver: DataFrame) -> DataFrame:
    """Readings per normalised sensor type in bins one unit wide."""
    finite = silver.where(is_finite("value"))
    return finite.groupBy(
        F.lower(strip_space("sensor_type")).alias("sensor_type"),
        F.floor(F.col("value").cast("double")).cast("double").alias("bin_start"),
    ).agg(F.count(F.lit(1)).alias("readings"))


def sensor_period_summary(silver: DataFrame) -> DataFrame:
    """One profile row per sensor over all of its rows."""
    finite = is_finite("value")
    fv = F.when(finite, F.col("value"))
    return silver.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.isnan("value"), F.lit(1))).alias("nan_rows"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.avg(fv.cast("double")).alias("mean"),
        F.stddev_samp(fv.cast("double")).alias("stddev"),
        F.min(fv).alias("min_value"),
        F.max(fv).alias("max_value"),
    )


def silver_partition_stats(silver: DataFrame) -> DataFrame:
    """Per sensor partition: rows, null-timestamp rows, repeated keys, last write."""
    return silver.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("timestamp").isNull(), F.lit(1))).alias("null_timestamp_rows"),
        (F.count("timestamp") - F.countDistinct("timestamp")).alias("repeated_key_rows"),
        F.max("ingestion_time").alias("last_ingestion"),
    )


def sensor_latest_reading(silver: DataFrame) -> DataFrame:
    """The latest reading of each sensor, ties to the larger value, then the later write."""
    timed = silver.where(F.col("timestamp").isNotNull())
    best = F.max(
        F.struct("timestamp", "value", "ingestion_time", "sensor_name", "sensor_type")
    ).alias("_latest")
    return timed.groupBy("sensor_id").agg(best).select(
        "sensor_id",
        "_latest.timestamp",
        "_latest.value",
        "_latest.sensor_name",
        "_latest.sensor_type",
    )


def unit_normalised_daily_summary(silver: DataFrame) -> DataFrame:
    """Daily summary per sensor and unit with Fahrenheit readings converted to Celsius.

    Gold averages whatever unit a sensor reports in; this view puts
    temperatures on one scale first. Units are matched by their canonical
    spelling (trimmed, any case, the degree-sign form of Celsius included);
    other units pass through unchanged. Rows without a timestamp are left out.
    """
    from sensorlake.operators.quality import UNIT_ALIASES, UNITS, canonical_text

    unit = canonical_text(F.col("unit"), UNITS, UNIT_ALIASES)
    fahrenheit = unit == F.lit("Fahrenheit")
    value = F.col("value").cast("double")
    rows = silver.where(F.col("timestamp").isNotNull()).select(
        "sensor_id",
        utc_day(F.col("timestamp")).alias("date"),
        F.when(fahrenheit, F.lit("Celsius")).otherwise(unit).alias("unit"),
        F.when(fahrenheit, (value - F.lit(32.0)) * F.lit(5.0 / 9.0)).otherwise(value).alias("v"),
    )
    return rows.groupBy("sensor_id", "date", "unit").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("v").alias("average"),
        F.max("v").alias("maximum"),
        F.min("v").alias("minimum"),
    )
