"""Robust statistics: sigma-clipped daily means and median / MAD baselines.

Both avoid gathering a group's readings in one task. Medians come from one
count per distinct value, made map-side, so a busy sensor costs its distinct
values, not its rows; readings are joined once, to the finished norms. Sigma
clipping is an iterative DataFrame job: each round is one aggregation and one
join over the groups still changing, and lineage is cut with a reliable
checkpoint every round.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions import is_finite, utc_day, utc_hour_of_day
from sensorlake.sources.tables import shared_scratch_root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the cluster's ``spark.checkpoint.dir`` for reliable checkpoints."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_scratch_root(spark)}/sensorlake-checkpoints")


def sigma_clipped_daily_mean(silver: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Per sensor and UTC day, the mean after repeatedly removing values beyond ``sigmas`` deviations.

    Output: clipped_mean, kept and removed counts, and passes (rounds that
    removed something). Groups leave the loop as soon as a round removes
    nothing from them; the loop ends when no group is left.
    """
    spark = silver.sparkSession
    ensure_checkpoint_dir(spark)
    keys = ["sensor_id", "date"]
    active = silver.where(F.col("timestamp").isNotNull() & is_finite("value")).select(
        "sensor_id", utc_day(F.col("timestamp")).alias("date"), F.col("value").cast("double").alias("v")
    )
    totals, finished = None, []
    for passes in itertools.count():
        # The extremes tell whether any value of a group lies outside, so only those groups' rows are judged.
        stats = (
            active.groupBy(*keys)
            .agg(F.avg("v").alias("_mean"), F.stddev_pop("v").alias("_std"), F.count(F.lit(1)).alias("kept"), F.min("v").alias("_lo"), F.max("v").alias("_hi"))
            .withColumn("_limit", F.lit(sigmas) * F.col("_std"))
            .withColumn("_changing", F.greatest(F.col("_hi") - F.col("_mean"), F.col("_mean") - F.col("_lo")) > F.col("_limit"))
            .checkpoint()
        )
        if totals is None:
            totals = stats.select(*keys, F.col("kept").alias("_total"))
        finished.append(stats.where("not _changing").select(*keys, F.col("_mean").alias("clipped_mean"), "kept", F.lit(passes).alias("passes")))
        changing = stats.where("_changing").select(*keys, "_mean", "_limit")
        if changing.isEmpty():
            break
        active = active.join(changing, keys).where(F.abs(F.col("v") - F.col("_mean")) <= F.col("_limit")).select(*keys, "v").checkpoint()
    result = finished[0]
    for part in finished[1:]:
        result = result.unionByName(part)
    return result.join(totals, keys, "inner").select(
        *keys,
        "clipped_mean",
        F.col("kept").cast("long").alias("kept"),
        (F.col("_total") - F.col("kept")).cast("long").alias("removed"),
        F.col("passes").cast("int").alias("passes"),
    )


def seasonal_baseline_anomalies(silver: DataFrame, factor: float = 5.0) -> DataFrame:
    """Readings far from their sensor's usual value for the UTC hour of day.

    baseline is the lower median of the (sensor, hour) group, mad the lower
    median of absolute differences from it; a reading is flagged when its
    difference exceeds ``factor`` times a positive mad.
    """
    rows = silver.where(F.col("timestamp").isNotNull() & is_finite("value")).withColumn(
        "_hour", utc_hour_of_day(F.col("timestamp"))
    )
    keys = ["sensor_id", "_hour"]
    group = Window.partitionBy(*keys)

    def with_median(counts: DataFrame, column: str, name: str) -> DataFrame:
        """Add the lower median of ``column`` in each group of counted values."""
        upper_half = 2 * F.sum("_n").over(group.orderBy(column)) >= F.sum("_n").over(group)
        return counts.withColumn("_upper", upper_half).withColumn(name, F.min(F.when(F.col("_upper"), F.col(column))).over(group))

    dev = F.abs(F.col("value").cast("double") - F.col("baseline").cast("double"))
    counts = with_median(rows.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("_n")), "value", "baseline")
    norms = with_median(counts.withColumn("_dev", dev), "_dev", "_mad").groupBy(*keys).agg(F.first("baseline").alias("baseline"), F.first("_mad").alias("_mad"))
    scored = rows.join(norms.where("_mad > 0"), keys).withColumn("_dev", dev)
    return scored.where(F.col("_dev") > F.lit(factor) * F.col("_mad")).select(
        "sensor_id",
        "timestamp",
        "value",
        F.col("baseline").cast("float").alias("baseline"),
        ((F.col("value").cast("double") - F.col("baseline").cast("double")) / F.col("_mad")).alias("deviation"),
    )
