"""Joining readings to the sensor dimension and stamping a run time."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def enrich_join(
    readings: DataFrame,
    dimension: DataFrame,
    on: str = "sensor_id",
    attributes: Sequence[str] = ("sensor_name", "sensor_type", "unit"),
) -> DataFrame:
    """Inner equi-join of readings to the dimension, compared as 32-bit integers.

    Unknown and null ids drop out; an id registered k times yields k rows.
    Output: the key once, first, then the readings' other columns, then the
    dimension's attributes, copied unchanged.
    """
    key_type = readings.schema[on].dataType.simpleString()
    # An id that does not fit the readings' key type can match no reading.
    dim = dimension.select(F.col(on).try_cast(key_type).alias(on), *attributes).where(F.col(on).isNotNull())
    joined = readings.join(dim, on, "inner")
    rest = [c for c in readings.columns if c != on]
    return joined.select(on, *rest, *attributes)


def one_registration_per_sensor(
    dimension: DataFrame,
    on: str = "sensor_id",
    attributes: Sequence[str] = ("sensor_name", "sensor_type", "unit"),
) -> DataFrame:
    """One dimension row per id, so a re-registered sensor cannot multiply readings.

    The registration kept is the smallest (name, type, unit) triple, which
    makes the choice deterministic.
    """
    best = F.min(F.struct(*[F.col(a) for a in attributes])).alias("_best")
    return dimension.groupBy(on).agg(best).select(on, *[F.col(f"_best.{a}").alias(a) for a in attributes])


def stamp_ingestion_time(
    df: DataFrame, run_time: dt.datetime | None = None, column: str = "ingestion_time"
) -> DataFrame:
    """Add one processing instant to every row.

    With ``run_time`` given every row carries it. Otherwise the instant is
    taken once, on the client, at the start of the job, and passed to Spark
    as a literal, so every query of a multi-step job sees the same value.
    """
    if run_time is None:
        run_time = dt.datetime.now(dt.timezone.utc)
    if run_time.tzinfo is None:
        run_time = run_time.replace(tzinfo=dt.timezone.utc)
    return df.withColumn(column, F.lit(run_time).cast("timestamp"))
