"""Per-sensor time-series reports that stay skew-safe.

A busy sensor may send a large share of all readings, so nothing here
groups one sensor's raw rows into a single task. Rows are first reduced
per (sensor, time bucket) with map-side combinable aggregates; only those
bucket rows, whose number per sensor is bounded by the time span rather
than by the data volume, are then ordered per sensor with a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions import MICROS_PER_SECOND, floor_utc, is_finite

SLOT_MICROS = 15 * 60 * MICROS_PER_SECOND


def reading_gaps(silver: DataFrame, min_gap_seconds: int = 21_600) -> DataFrame:
    """Intervals longer than ``min_gap_seconds`` between consecutive distinct readings.

    Readings are bucketed into windows of ``min_gap_seconds``; a gap inside
    one bucket is shorter than the threshold, so every long gap runs from
    the last reading of a non-empty bucket to the first reading of the next
    non-empty one. Only (sensor, bucket) rows go through the window.
    """
    width = max(1, int(min_gap_seconds)) * MICROS_PER_SECOND
    timed = silver.where(F.col("timestamp").isNotNull())
    buckets = timed.groupBy("sensor_id", floor_utc(F.col("timestamp"), width).alias("_b")).agg(
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last")
    )
    w = Window.partitionBy("sensor_id").orderBy("_b")
    pairs = buckets.select(
        "sensor_id",
        F.lag("_last").over(w).alias("gap_start"),
        F.col("_first").alias("gap_end"),
    )
    diff = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return pairs.where(F.col("gap_start").isNotNull() & (diff > F.lit(int(min_gap_seconds) * MICROS_PER_SECOND))).select(
        "sensor_id", "gap_start", "gap_end", (diff / F.lit(MICROS_PER_SECOND)).cast("long").alias("gap_seconds")
    )


def sensor_stats(rows: DataFrame, keys=("sensor_id",)) -> DataFrame:
    """Mean and population deviation of values per key, in double."""
    return rows.groupBy(*keys).agg(
        F.avg(F.col("value").cast("double")).alias("_mean"),
        F.stddev_pop(F.col("value").cast("double")).alias("_std"),
    )


def value_outliers_zscore(silver: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Readings more than ``threshold`` population deviations from their sensor's mean."""
    rows = silver.where(F.col("timestamp").isNotNull() & is_finite("value"))
    stats = sensor_stats(rows).where(F.col("_std") > 0)
    joined = rows.join(stats, "sensor_id", "inner")
    z = (F.col("value").cast("double") - F.col("_mean")) / F.col("_std")
    return joined.where(F.abs(z) > F.lit(float(threshold))).select(
        "sensor_id", "timestamp", "value", z.alias("zscore")
    )


def gap_filled_series(silver: DataFrame) -> DataFrame:
    """Each sensor's readings on a 15-minute UTC grid, carrying the last value forward.

    Slots with readings hold their mean; empty slots between a sensor's first
    and last reading take the value of the nearest earlier filled slot.
    """
    rows = silver.where(F.col("timestamp").isNotNull() & is_finite("value"))
    slots = rows.groupBy("sensor_id", floor_utc(F.col("timestamp"), SLOT_MICROS).alias("slot_start")).agg(
        F.avg(F.col("value").cast("double")).alias("_mean")
    )
    following = F.lead("slot_start").over(Window.partitionBy("sensor_id").orderBy("slot_start"))
    step = F.expr("INTERVAL 15 MINUTES")
    return slots.withColumn("_until", F.coalesce(following - step, "slot_start")).select(
        "sensor_id",
        F.posexplode(F.sequence("slot_start", "_until", step)).alias("_ahead", "slot_start"),
        F.col("_mean").alias("value"),
    ).select("sensor_id", "slot_start", "value", (F.col("_ahead") > 0).alias("filled"))
