"""Sensor registrations: JSON files that name, rename and correct sensors.

A registration file holds one array of objects, each registering one sensor.
The registration that counts is the one in the file that arrived last.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.operators.enrich import stamp_ingestion_time
from sensorlake.operators.merge import merge_rows
from sensorlake.sources.json_scan import json_array_scan

REGISTRATION = "sensor_name STRING, sensor_id BIGINT, sensor_type STRING, unit STRING, installed_at TIMESTAMP"
LABELS = ("sensor_name", "sensor_type", "unit")


def current_registrations(files: DataFrame) -> DataFrame:
    """One row per registered sensor, from the file that arrived last.

    Ties go to the greater file name, then to the later object in the file.
    """
    order = ("arrived_at", "file_name", "place")
    rows = json_array_scan(files, REGISTRATION, order).where("sensor_id is not null")
    rest = [c for c in rows.columns if c != "sensor_id"]
    last = rows.groupBy("sensor_id").agg(F.max(F.struct(*rest)).alias("last"))
    return last.select("sensor_id", *[f"last.{c}" for c in (*LABELS, "installed_at")])


def registration_history(files: DataFrame) -> DataFrame:
    """One row per sensor and period with the same labels: ``sensor_id, <labels>, valid_from, valid_to``.

    A registration holds from its file's arrival until the sensor's next one;
    of several that arrive together only the last counts. One that repeats the
    labels before it continues their period. ``valid_to`` is null for the last.
    """
    rows = json_array_scan(files, REGISTRATION, ("arrived_at", "file_name", "place")).where("sensor_id is not null")
    last = rows.groupBy("sensor_id", "arrived_at").agg(F.max(F.struct("file_name", "place", *LABELS)).alias("last"))
    by_arrival = Window.partitionBy("sensor_id").orderBy("valid_from")
    labels = F.struct(*LABELS)
    changed = last.select("sensor_id", *[f"last.{c}" for c in LABELS], F.col("arrived_at").alias("valid_from"))
    changed = changed.withColumn("before", F.lag(labels).over(by_arrival)).where(~labels.eqNullSafe(F.col("before"))).drop("before")
    return changed.withColumn("valid_to", F.lead("valid_from").over(by_arrival))


def enrich_as_of(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Readings with the labels that :func:`registration_history` has for their sensor at their time.

    Readings without a registration at that time drop out. Periods of a sensor
    never overlap, so no reading is repeated. The join is on the sensor: the
    planner broadcasts a small history, and splits a busy sensor otherwise.
    """
    periods = history.select(F.col("sensor_id").try_cast("int").alias("sensor_id"), *LABELS, "valid_from", "valid_to")
    r, h = readings.alias("r"), periods.alias("h")
    valid = (F.col("h.valid_from") <= F.col("r.timestamp")) & (F.col("h.valid_to").isNull() | (F.col("r.timestamp") < F.col("h.valid_to")))
    return r.join(h, (F.col("r.sensor_id") == F.col("h.sensor_id")) & valid).select("r.*", *[f"h.{c}" for c in LABELS])


def refreshed_dimension(dimension: DataFrame, files: DataFrame) -> DataFrame:
    """The dimension after merging the current registrations into it by sensor.

    Every row of a registered sensor takes its labels, nulls included; new
    sensors are added once and all other rows stay.
    """
    return merge_rows(dimension, current_registrations(files), ["sensor_id"])


def relabelled(silver: DataFrame, files: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Silver rows of the sensors that have outdated labels, all brought up to date.

    Rows that already agree with the current registration keep their
    ``ingestion_time``; the others take ``run_time``.
    """
    current = current_registrations(files).select(
        F.col("sensor_id").try_cast("int").alias("sensor_id"), *[F.col(c).alias(f"_{c}") for c in LABELS]
    )
    same = F.lit(True)
    for c in LABELS:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    labels = silver.select("sensor_id", *LABELS).distinct()
    outdated = labels.join(current, "sensor_id").where(~same).select("sensor_id").distinct()
    rows = silver.join(outdated, "sensor_id", "left_semi").join(current, "sensor_id")
    stamped = stamp_ingestion_time(rows, run_time, "_now")
    changes = {c: F.col(f"_{c}") for c in LABELS} | {"ingestion_time": F.when(same, F.col("ingestion_time")).otherwise(F.col("_now"))}
    return stamped.select(*[changes[c].alias(c) if c in changes else F.col(c) for c in silver.columns])
