"""Data-quality reports over bronze, silver, gold and the sensor dimension.

Each report is one or two aggregations plus, where the dimension is
involved, a semi or anti join against its distinct ids (a dimension-sized
input, broadcast by the planner when small).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions import seconds_between, strip_space, utc_day
from sensorlake.operators.summary import daily_summary

# The one spelling of each sensor type, matched ignoring case.
SENSOR_TYPES = ("Temperature", "Humidity", "Pressure", "CO2")
# The one spelling of each unit, matched ignoring case; the degree sign form
# of Celsius is mapped as well.
UNITS = ("Celsius", "Fahrenheit", "Percent", "hPa", "ppm")
UNIT_ALIASES = {"°c": "Celsius"}


def _dimension_ids(dimension: DataFrame, as_type: str = "int") -> DataFrame:
    return dimension.select(F.col("sensor_id").try_cast(as_type).alias("sensor_id")).distinct()


def unknown_sensor_readings(valid: DataFrame, dimension: DataFrame) -> DataFrame:
    """Valid readings per sensor id missing from the dimension."""
    unknown = valid.join(_dimension_ids(dimension), "sensor_id", "left_anti")
    return unknown.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def duplicate_sensor_ids(dimension: DataFrame) -> DataFrame:
    """Ids registered more than once, with the number of distinct registrations."""
    return (
        dimension.groupBy("sensor_id")
        .agg(
            F.count(F.lit(1)).alias("registrations"),
            F.countDistinct(F.struct("sensor_name", "sensor_type", "unit")).alias("distinct_rows"),
        )
        .where(F.col("registrations") >= 2)
    )


def silent_sensors(dimension: DataFrame, valid_timed: DataFrame) -> DataFrame:
    """Registered ids with no valid, timed reading at all."""
    reporting = valid_timed.select(F.col("sensor_id").cast("bigint").alias("sensor_id")).distinct()
    return _dimension_ids(dimension, "bigint").join(reporting, "sensor_id", "left_anti")


def canonical_text(text: Column, spellings, aliases=None) -> Column:
    """Trimmed text mapped to its one spelling, ignoring case; unknown text stays trimmed."""
    mapping = {s.lower(): s for s in spellings}
    mapping.update(aliases or {})
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    trimmed = strip_space(text)
    return F.coalesce(F.try_element_at(lookup, F.lower(trimmed)), trimmed)


def dimension_conform(dimension: DataFrame) -> DataFrame:
    """Trim names and map types and units to one spelling each; collapse exact repeats."""
    return dimension.select(
        "sensor_id",
        strip_space("sensor_name").alias("sensor_name"),
        canonical_text(F.col("sensor_type"), SENSOR_TYPES).alias("sensor_type"),
        canonical_text(F.col("unit"), UNITS, UNIT_ALIASES).alias("unit"),
    ).distinct()


def retired_sensor_rows(silver: DataFrame, dimension: DataFrame) -> DataFrame:
    """Silver rows of sensors no longer in the dimension, per sensor."""
    retired = silver.join(_dimension_ids(dimension), "sensor_id", "left_anti")
    return retired.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("timestamp").alias("last_timestamp"),
    )


def _close(a: Column, b: Column, rel: float) -> Column:
    a, b = a.cast("double"), b.cast("double")
    both_nan = F.isnan(a) & F.isnan(b)
    larger = F.greatest(F.abs(a), F.abs(b))  # NaN ranks above infinity
    near = (larger < float("inf")) & (F.abs(a - b) <= F.lit(rel) * larger)
    return F.coalesce(both_nan | (a == b) | near, F.lit(False))


def silver_gold_reconcile(silver: DataFrame, gold: DataFrame, rel_tol: float = 1e-6) -> DataFrame:
    """Classify every sensor-day as match, mismatch, missing_in_gold or missing_in_silver.

    Gold may repeat a key: the key matches only if every gold row matches,
    and ``gold_average`` is the smallest of the gold means (NaN largest).
    """
    fresh = daily_summary(silver.where(F.col("timestamp").isNotNull())).select(
        "sensor_id",
        "date",
        F.col("average_temperature").alias("_s_avg"),
        F.col("max_temperature").alias("_s_max"),
        F.col("min_temperature").alias("_s_min"),
        F.lit(True).alias("_in_silver"),
    )
    g = gold.where(F.col("date").isNotNull()).select(
        "sensor_id",
        "date",
        F.col("average_temperature").alias("_g_avg"),
        F.col("max_temperature").alias("_g_max"),
        F.col("min_temperature").alias("_g_min"),
        F.lit(True).alias("_in_gold"),
    )
    pairs = g.join(fresh, ["sensor_id", "date"], "full_outer")
    row_match = (
        _close(F.col("_g_avg"), F.col("_s_avg"), rel_tol)
        & _close(F.col("_g_max"), F.col("_s_max"), rel_tol)
        & _close(F.col("_g_min"), F.col("_s_min"), rel_tol)
    )
    per_key = pairs.groupBy("sensor_id", "date").agg(
        F.max(F.coalesce("_in_gold", F.lit(False))).alias("_has_gold"),
        F.max(F.coalesce("_in_silver", F.lit(False))).alias("_has_silver"),
        F.min(row_match).alias("_all_match"),
        F.min("_g_avg").alias("gold_average"),
        F.max("_s_avg").alias("silver_average"),
    )
    status = (
        F.when(~F.col("_has_gold"), F.lit("missing_in_gold"))
        .when(~F.col("_has_silver"), F.lit("missing_in_silver"))
        .when(F.col("_all_match"), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return per_key.select(
        "sensor_id", "date", status.alias("status"), "gold_average", "silver_average"
    )


def file_row_counts(parsed: DataFrame) -> DataFrame:
    """Per bronze file: rows, valid rows, valid reading time range, distinct sensors.

    ``parsed`` is bronze after ``conform_types``; valid means a parsed id and value.
    """
    valid = F.col("sensor_id").isNotNull() & F.col("value").isNotNull()
    return parsed.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(valid, F.lit(1))).alias("valid_rows"),
        F.min(F.when(valid, F.col("timestamp"))).alias("min_reading_time"),
        F.max(F.when(valid, F.col("timestamp"))).alias("max_reading_time"),
        F.countDistinct(F.when(valid, F.col("sensor_id"))).alias("distinct_sensors"),
    )


def arrival_lag_by_day(valid_timed: DataFrame, late_after_seconds: int = 86_400) -> DataFrame:
    """Per reading day: count and mean / min / max arrival lag, and late readings."""
    lagged = valid_timed.withColumn("_lag", seconds_between("arrived_at", "timestamp"))
    return lagged.groupBy(utc_day(F.col("timestamp")).alias("date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(F.col("_lag").cast("double")).alias("mean_lag_seconds"),
        F.min("_lag").alias("min_lag_seconds"),
        F.max("_lag").alias("max_lag_seconds"),
        F.count(F.when(F.col("_lag") > F.lit(late_after_seconds), F.lit(1))).alias("late_readings"),
    )


def late_reading_days(valid_timed: DataFrame, dimension: DataFrame, since: dt.datetime) -> DataFrame:
    """Registered sensor-days that received readings after ``since`` for days already begun."""
    since_lit = F.lit(since).cast("timestamp")
    late = (
        valid_timed.where(F.col("arrived_at") > since_lit)
        .join(_dimension_ids(dimension), "sensor_id", "left_semi")
        .withColumn("date", utc_day(F.col("timestamp")))
        .where(F.col("date") < since_lit)
    )
    return late.groupBy("sensor_id", "date").agg(
        F.count(F.lit(1)).alias("late_readings"),
        F.max("arrived_at").alias("last_arrival"),
    )


def silver_bronze_reconcile(silver: DataFrame, expected: DataFrame) -> DataFrame:
    """Per sensor and UTC day, how the stored readings agree with those ``expected`` from bronze.

    ``expected`` has one row per (sensor_id, timestamp). Every such key of
    either side counts once, as matching, stale (a stored row has another
    value), missing from silver, or unsupported by bronze. ``repeated`` counts
    the keys stored more than once. Stored rows without a timestamp are ignored.
    """
    key = ["sensor_id", "timestamp"]
    stored = silver.where(F.col("timestamp").isNotNull()).groupBy(*key).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("value").alias("_values"),
        F.min("value").alias("_least"),
        F.max("value").alias("_most"),
    )
    both = stored.join(expected.select(*key, "value", F.lit(True).alias("_expected")), key, "full_outer")
    same = (F.col("_least") == F.col("value")) & (F.col("_most") == F.col("value")) & (F.col("_values") == F.col("_rows"))
    status = (
        F.when(F.col("_rows").isNull(), F.lit("missing"))
        .when(F.col("_expected").isNull(), F.lit("unsupported"))
        .when(same, F.lit("matching"))
        .otherwise(F.lit("stale"))
    )
    return (
        both.withColumn("_status", status)
        .groupBy("sensor_id", utc_day(F.col("timestamp")).alias("date"))
        .agg(
            *[F.count_if(F.col("_status") == s).alias(s) for s in ("matching", "stale", "missing", "unsupported")],
            F.count_if(F.col("_rows") > 1).alias("repeated"),
        )
    )


def landing_file_audit(files: DataFrame, bronze: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per landing file: does it parse, objects, valid objects, already in bronze.

    Valid objects pass ``validate_readings`` with a timestamp and name a
    registered sensor. A line file parses when every non-empty line does.
    """
    from sensorlake.operators.validate import valid_timed_readings
    from sensorlake.sources.landing import landing_documents, parse_documents

    docs = parse_documents(landing_documents(files))
    doc_ok = docs.groupBy("file_name").agg(F.min("ok").alias("_all_ok"))
    objects = docs.where("ok").select("file_name", "arrived_at", F.explode("objects").alias("o"))
    objects = objects.where(F.col("o").isNotNull()).select(
        "file_name", "arrived_at", "o.timestamp", "o.sensor_id", "o.value"
    )
    counts = objects.groupBy("file_name").agg(F.count(F.lit(1)).alias("objects"))
    valid = (
        valid_timed_readings(objects)
        .join(_dimension_ids(dimension), "sensor_id", "left_semi")
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("valid_objects"))
    )
    loaded = bronze.select("file_name").distinct().withColumn("_loaded", F.lit(True))
    return (
        files.select("file_name", "arrived_at")
        .join(doc_ok, "file_name", "left")
        .join(counts, "file_name", "left")
        .join(valid, "file_name", "left")
        .join(loaded, "file_name", "left")
        .select(
            "file_name",
            "arrived_at",
            F.coalesce("_all_ok", F.lit(True)).alias("parse_ok"),
            F.coalesce("objects", F.lit(0)).cast("long").alias("objects"),
            F.coalesce("valid_objects", F.lit(0)).cast("long").alias("valid_objects"),
            F.coalesce("_loaded", F.lit(False)).alias("already_loaded"),
        )
    )
