"""Approximate aggregates with stated error bounds.

Each is a single aggregation with a mergeable sketch buffer (quantile
summaries, HyperLogLog++), so partial aggregation happens map-side and a
busy sensor never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions import is_finite, utc_day

# percentile_approx guarantees a rank error of at most n / accuracy.
PERCENTILE_ACCURACY = 1_000
# HyperLogLog++ relative standard deviation; 1% keeps estimates well within 5%.
DISTINCT_RSD = 0.01


def approx_daily_percentiles(silver: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of values per sensor and UTC day."""
    rows = silver.where(F.col("timestamp").isNotNull() & is_finite("value"))
    q = F.percentile_approx("value", [0.05, 0.5, 0.95], accuracy)
    out = rows.groupBy("sensor_id", utc_day(F.col("timestamp")).alias("date")).agg(
        F.count(F.lit(1)).alias("readings"), q.alias("_q")
    )
    return out.select(
        "sensor_id",
        "date",
        "readings",
        F.col("_q")[0].alias("p05"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p95"),
    )


def approx_distinct_sensors_per_day(valid_timed: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact readings and approximate distinct sensors per UTC day."""
    return valid_timed.groupBy(utc_day(F.col("timestamp")).alias("date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("sensor_id", rsd).alias("sensors"),
    )


def heavy_sensors(with_ids: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sensors sending at least ``min_share`` of all rows with a parsed id.

    Counts per sensor come from a map-side combined aggregation, so they are
    exact at the cost of one small shuffle. They are cached (one row per
    sensor), and the total is summed from them rather than by a second scan.
    """
    counts = with_ids.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("readings")).persist()
    total = counts.agg(F.sum("readings")).first()[0] or 0
    share = F.col("readings").cast("double") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return counts.where(F.col("readings") >= F.lit(min_share * total)).select(
        "sensor_id", "readings", share.alias("share")
    )
