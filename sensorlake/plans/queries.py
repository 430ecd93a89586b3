"""Named queries over a folder of input tables.

Each function takes a session and ``data_dir``, a folder holding the input
tables as ``<name>.parquet`` (``sensor_config``, ``raw_readings``,
``landing_files``, ``measurements``, ``daily_sensor_summary``), and returns
a DataFrame. Jobs that write tables do so in a fresh lakehouse environment
under the cluster's shared scratch folder (``spark.checkpoint.dir``) and
return the written table read back by name; the input folder is only read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions import local_day, parse_sensor_id
from sensorlake.operators import approx, dedup, models, peers, quality, robust, series, summary
from sensorlake.operators.enrich import enrich_join, stamp_ingestion_time
from sensorlake.operators.layout import compact_and_cluster
from sensorlake.operators.registrations import LABELS
from sensorlake.operators.validate import (
    conform_types,
    require_not_null,
    valid_timed_readings,
    validate_readings,
)
from sensorlake.plans import layers
from sensorlake.sources.landing import BRONZE_COLUMNS, landing_rejects, parse_landing
from sensorlake.sources.tables import (
    Lakehouse,
    fresh_lakehouse,
    load_if_absent,
    load_overwrite,
    partitioned_create,
)

UTC = dt.timezone.utc

# Parameters of the parameterised queries, chosen inside the span of the
# readings (2024-03-10 to 2024-04-10) and of silver (from 2024-02-26).
LATE_SINCE = dt.datetime(2024, 4, 1, tzinfo=UTC)
SILVER_SINCE = dt.datetime(2024, 4, 1, tzinfo=UTC)
GOLD_SINCE = dt.datetime(2024, 3, 10, tzinfo=UTC)
BACKFILL_FIRST_DAY = dt.datetime(2024, 3, 1, tzinfo=UTC)
BACKFILL_LAST_DAY = dt.datetime(2024, 3, 7, tzinfo=UTC)
FAULTY_DAY = dt.datetime(2024, 3, 12, tzinfo=UTC)
SUMMARY_ZONE = "Europe/Berlin"
RUN_TIME = dt.datetime(2024, 4, 11, tzinfo=UTC)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _raw(spark, d):
    return read_input(spark, d, "raw_readings")


def _dim(spark, d):
    return read_input(spark, d, "sensor_config")


def _silver(spark, d):
    return read_input(spark, d, "measurements")


def _gold(spark, d):
    return read_input(spark, d, "daily_sensor_summary")


def _landing(spark, d):
    return read_input(spark, d, "landing_files")


def _registrations(spark, d):
    return read_input(spark, d, "config_files")


def _now() -> dt.datetime:
    return dt.datetime.now(UTC)


def _lake(spark: SparkSession, prefix: str) -> Lakehouse:
    lake = fresh_lakehouse(spark, prefix)
    lake.create_layers(spark)
    return lake


def _stage(df: DataFrame, table: str, partition_by: str | None = None) -> None:
    """Copy an input table into the lakehouse as the existing state of a layer table."""
    if partition_by:
        partitioned_create(df, table, partition_by)
    else:
        df.write.format("parquet").mode("errorifexists").saveAsTable(table)


# Validation and enrichment -------------------------------------------------


def conform_types_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze readings with their three texts parsed in place; unparseable text becomes null."""
    return conform_types(_raw(spark, data_dir))


def require_not_null_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows whose sensor id and value texts are present (NaN and blanks count as present)."""
    return require_not_null(_raw(spark, data_dir), ["sensor_id", "value"])


def validate_readings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze readings that silver accepts: parsed id and value, timestamp possibly null."""
    return validate_readings(_raw(spark, data_dir))


def enrich_join_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated readings joined to every registration of their sensor; unregistered ids drop out."""
    return enrich_join(validate_readings(_raw(spark, data_dir)), _dim(spark, data_dir))


def stamp_ingestion_time_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched readings stamped with one processing instant for the whole run."""
    return stamp_ingestion_time(enrich_join_query(spark, data_dir))


def day_bucket_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver readings with the UTC midnight that starts their day."""
    return summary.day_bucket(_silver(spark, data_dir))


def daily_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily average, maximum and minimum per registered sensor, from bronze, with no writes."""
    return summary.registered_daily_summary(validate_readings(_raw(spark, data_dir)), _dim(spark, data_dir))


def daily_summary_session_zone_query(spark: SparkSession, data_dir: str, zone: str = SUMMARY_ZONE) -> DataFrame:
    """Silver summarised per sensor and local calendar day in a time zone, daylight saving included."""
    return summary.daily_summary(_silver(spark, data_dir), bucket=lambda c: local_day(c, zone))


def quarantine_bad_readings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows that silver rejects, with the first failed check, written to a quarantine table."""
    lake = _lake(spark, "quarantine")
    return layers.quarantine_job(spark, lake, _raw(spark, data_dir), _dim(spark, data_dir))


# Landing files and tables ---------------------------------------------------


def table_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the silver input as a catalog table (no copy) and scan it by name."""
    lake = _lake(spark, "scan")
    name = lake.silver
    path = f"{data_dir.rstrip('/')}/measurements.parquet"
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    return spark.table(name)


def load_overwrite_query(spark: SparkSession, data_dir: str, file_names: Sequence[str] | None = None) -> DataFrame:
    """Load the line files into a table, then replace it with the rows of the named landing files, or of all."""
    lake = _lake(spark, "overwrite")
    landing = _landing(spark, data_dir)
    name = lake.table("bronze", "landing_load")
    load_overwrite(parse_landing(landing.where(F.lower("file_name").endswith(".jsonl"))).select(*BRONZE_COLUMNS), name)
    chosen = landing if file_names is None else landing.where(F.col("file_name").isin(list(file_names)))
    return load_overwrite(parse_landing(chosen).select(*BRONZE_COLUMNS), name)


def load_if_absent_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dimension once; a second call must neither read its source nor change the table."""
    lake = _lake(spark, "ifabsent")
    dim = _dim(spark, data_dir).select("sensor_id", "sensor_name", "sensor_type", "unit")
    load_if_absent(spark, lake.sensor_config, lambda: dim)

    def must_not_open():
        raise AssertionError("the source of an existing table was opened")

    return load_if_absent(spark, lake.sensor_config, must_not_open)


def partitioned_create_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver copied into a new table with one partition per sensor, read back by name."""
    lake = _lake(spark, "pcreate")
    return partitioned_create(_silver(spark, data_dir), lake.table("silver", "measurements_copy"), "sensor_id")


def compact_and_cluster_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store gold as earlier appends leave it (a file per task and date), then compact it."""
    lake = _lake(spark, "compact")
    gold = _gold(spark, data_dir)
    gold.repartition(8).write.format("parquet").partitionBy("date").saveAsTable(lake.gold)
    return compact_and_cluster(spark, lake.gold, "date", "sensor_id").select(*gold.columns)


def dimension_setup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The layer namespaces and the dimension table, loaded once; a rerun changes nothing."""
    lake = fresh_lakehouse(spark, "setup")
    dim = _dim(spark, data_dir).select("sensor_id", "sensor_name", "sensor_type", "unit")
    layers.dimension_setup(spark, lake, lambda: dim)
    return layers.dimension_setup(spark, lake, lambda: dim)


def dimension_file_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension table, loaded once from its registration files with typed columns."""
    lake = fresh_lakehouse(spark, "register")
    return layers.dimension_file_load(spark, lake, lambda: _registrations(spark, data_dir))


def dimension_refresh_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension after merging each sensor's current registration into it."""
    lake = _lake(spark, "register")
    _stage(_dim(spark, data_dir), lake.sensor_config)
    return layers.dimension_refresh(spark, lake, _registrations(spark, data_dir)).select("sensor_id", *LABELS)


def bronze_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bronze table created from the landing files, unless it exists already."""
    lake = _lake(spark, "bronze")
    return layers.bronze_load(spark, lake, _landing(spark, data_dir))


def bronze_append_new_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze after appending the landing files it has not loaded yet."""
    lake = _lake(spark, "append")
    _stage(_raw(spark, data_dir), lake.bronze)
    return layers.bronze_append_new_files(spark, lake, _landing(spark, data_dir))


def landing_rejects_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files and lines that do not parse, with the reason, for inspection and replay."""
    return landing_rejects(_landing(spark, data_dir))


def landing_file_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: does it parse, how many readings, how many valid, already in bronze."""
    return quality.landing_file_audit(_landing(spark, data_dir), _raw(spark, data_dir), _dim(spark, data_dir))


# Silver and gold jobs -------------------------------------------------------


def silver_initial_build_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first silver table: validated, latest-arrival, enriched and stamped readings per sensor and time."""
    lake = _lake(spark, "silver")
    return layers.silver_initial_build(spark, lake, _raw(spark, data_dir), _dim(spark, data_dir), _now())


def silver_refresh_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver after merging all of bronze into it by sensor and time."""
    lake = _lake(spark, "silver")
    _stage(_silver(spark, data_dir), lake.silver, "sensor_id")
    return layers.silver_refresh(spark, lake, _raw(spark, data_dir), _dim(spark, data_dir), _now())


def silver_incremental_upsert_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver after merging only the bronze files that arrived after a given time."""
    lake = _lake(spark, "silver")
    _stage(_silver(spark, data_dir), lake.silver, "sensor_id")
    return layers.silver_incremental_upsert(
        spark, lake, _raw(spark, data_dir), _dim(spark, data_dir), SILVER_SINCE, _now()
    )


def silver_rebuild_from_bronze_query(spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """Silver replaced wholesale by what bronze implies; retired sensors and stale rows are gone."""
    lake = _lake(spark, "rebuild")
    _stage(_silver(spark, data_dir), lake.silver, "sensor_id")
    return layers.silver_rebuild_from_bronze(spark, lake, _raw(spark, data_dir), _dim(spark, data_dir), run_time)


def silver_as_of_registration_query(spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """Silver built so that renamed and re-configured sensors keep their history."""
    lake = _lake(spark, "asof")
    return layers.silver_as_of_registration(spark, lake, _raw(spark, data_dir), _registrations(spark, data_dir), run_time)


def dimension_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period in which a sensor kept its name, type and unit."""
    return layers.dimension_history(spark, _lake(spark, "history"), _registrations(spark, data_dir))


def silver_relabel_query(spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """Silver with the names, types and units of the current registrations."""
    lake = _lake(spark, "relabel")
    _stage(_silver(spark, data_dir), lake.silver, "sensor_id")
    return layers.silver_relabel(spark, lake, _registrations(spark, data_dir), run_time)


def quarantine_replay_query(spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """Silver after merging the quarantined readings that pass today's checks."""
    lake = _lake(spark, "replay")
    _stage(_silver(spark, data_dir), lake.silver, "sensor_id")
    _stage(read_input(spark, data_dir, "quarantined_readings"), lake.quarantine)
    return layers.quarantine_replay(spark, lake, _dim(spark, data_dir), run_time)


def silver_bronze_reconcile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and day: readings that match bronze, are stale, missing, unsupported or repeated."""
    expected = layers.silver_source(_raw(spark, data_dir), _dim(spark, data_dir), RUN_TIME)
    return quality.silver_bronze_reconcile(_silver(spark, data_dir), expected)


def gold_initial_build_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first gold table: daily average, maximum and minimum per sensor, clustered by sensor."""
    lake = _lake(spark, "gold")
    return layers.gold_initial_build(spark, lake, _silver(spark, data_dir)).select(*summary.GOLD_COLUMNS)


def _staged_gold(spark: SparkSession, data_dir: str, prefix: str) -> Lakehouse:
    lake = _lake(spark, prefix)
    _stage(_gold(spark, data_dir), lake.gold, "date")
    return lake


def gold_refresh_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold after merging a fresh daily summary of all silver into it."""
    lake = _staged_gold(spark, data_dir, "gold")
    return layers.gold_refresh(spark, lake, _silver(spark, data_dir)).select(*summary.GOLD_COLUMNS)


def gold_incremental_days_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold after recomputing only the sensor-days that received silver rows since a given time."""
    lake = _staged_gold(spark, data_dir, "gold")
    out = layers.gold_incremental_days(spark, lake, _silver(spark, data_dir), GOLD_SINCE)
    return out.select(*summary.GOLD_COLUMNS)


def gold_from_changes_query(spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """The sensor-days that a refresh of silver changes, with their gold figures before and after."""
    lake = _lake(spark, "changes")
    _stage(_silver(spark, data_dir), lake.silver, "sensor_id")
    layers.gold_initial_build(spark, lake, spark.table(lake.silver))
    return layers.gold_from_changes(spark, lake, _raw(spark, data_dir), _dim(spark, data_dir), run_time)


def gold_backfill_range_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold after recomputing a range of days from silver."""
    lake = _staged_gold(spark, data_dir, "gold")
    out = layers.gold_backfill_range(spark, lake, _silver(spark, data_dir), BACKFILL_FIRST_DAY, BACKFILL_LAST_DAY)
    return out.select(*summary.GOLD_COLUMNS)


def full_refresh_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the given bronze, silver and gold tables, then run the whole pipeline once."""
    lake = _lake(spark, "full")
    dim = _dim(spark, data_dir)
    layers.dimension_setup(spark, lake, lambda: dim)
    _stage(_raw(spark, data_dir), lake.bronze)
    _stage(_silver(spark, data_dir), lake.silver, "sensor_id")
    _stage(_gold(spark, data_dir), lake.gold, "date")
    out = layers.full_refresh(spark, lake, _landing(spark, data_dir), lambda: dim, _now())
    return out.select(*summary.GOLD_COLUMNS)


def first_full_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold of an empty lakehouse after loading all registration and landing files."""
    lake = fresh_lakehouse(spark, "first")
    out = layers.first_full_load(spark, lake, _registrations(spark, data_dir), _landing(spark, data_dir), _now())
    return out.select(*summary.GOLD_COLUMNS)


def incremental_refresh_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold after carrying only the new landing files through bronze and silver."""
    lake = _staged_gold(spark, data_dir, "incremental")
    _stage(_dim(spark, data_dir), lake.sensor_config)
    _stage(_raw(spark, data_dir), lake.bronze)
    _stage(_silver(spark, data_dir), lake.silver, "sensor_id")
    return layers.incremental_refresh(spark, lake, _landing(spark, data_dir), _now()).select(*summary.GOLD_COLUMNS)


def withdraw_files_query(spark: SparkSession, data_dir: str, day: dt.datetime = FAULTY_DAY) -> DataFrame:
    """Gold after undoing all files that arrived on a faulty day."""
    lake = _staged_gold(spark, data_dir, "withdraw")
    _stage(_dim(spark, data_dir), lake.sensor_config)
    _stage(_raw(spark, data_dir), lake.bronze)
    _stage(_silver(spark, data_dir), lake.silver, "sensor_id")
    return layers.withdraw_files(spark, lake, day, day + dt.timedelta(days=1), _now())


# Reports over bronze ----------------------------------------------------------


def reading_dedup_latest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reading per sensor and time, the latest arrival, with how many copies were delivered."""
    return dedup.latest_per_key(valid_timed_readings(_raw(spark, data_dir)), with_copies=True)


def exact_duplicate_readings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings delivered more than once with identical text, and in how many files."""
    return dedup.exact_duplicates(_raw(spark, data_dir))


def corrected_readings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings delivered with different values over time, with the first and the final value."""
    return dedup.corrected_readings(valid_timed_readings(_raw(spark, data_dir)))


def unknown_sensor_readings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings per sensor id missing from the dimension, which the join drops."""
    return quality.unknown_sensor_readings(validate_readings(_raw(spark, data_dir)), _dim(spark, data_dir))


def silent_sensors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered sensors without a single valid, timed reading."""
    return quality.silent_sensors(_dim(spark, data_dir), valid_timed_readings(_raw(spark, data_dir)))


def file_row_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bronze file: rows, valid rows, reading time range and distinct sensors."""
    return quality.file_row_counts(conform_types(_raw(spark, data_dir)))


def arrival_lag_by_day_query(spark: SparkSession, data_dir: str, late_after_seconds: int = 86_400) -> DataFrame:
    """Per reading day: how long readings took to arrive and how many came late."""
    return quality.arrival_lag_by_day(valid_timed_readings(_raw(spark, data_dir)), late_after_seconds)


def late_reading_days_query(spark: SparkSession, data_dir: str, since: dt.datetime = LATE_SINCE) -> DataFrame:
    """Registered sensor-days whose gold rows are stale because readings arrived after a given time."""
    return quality.late_reading_days(valid_timed_readings(_raw(spark, data_dir)), _dim(spark, data_dir), since)


def approx_distinct_sensors_per_day_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact readings and approximate distinct reporting sensors per day."""
    return approx.approx_distinct_sensors_per_day(valid_timed_readings(_raw(spark, data_dir)))


def approx_heavy_sensors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors sending at least one percent of all readings, exposing skew."""
    parsed = conform_types(_raw(spark, data_dir), {"sensor_id": parse_sensor_id})
    return approx.heavy_sensors(parsed.where(F.col("sensor_id").isNotNull()))


def reading_anomaly_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid bronze reading scored against robust per-sensor, per-hour norms learned from silver."""
    readings = valid_timed_readings(_raw(spark, data_dir))
    return models.reading_anomaly_model(_silver(spark, data_dir), readings, _dim(spark, data_dir))


# Dimension reports ------------------------------------------------------------


def duplicate_sensor_ids_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor ids registered more than once, with how many distinct registrations."""
    return quality.duplicate_sensor_ids(_dim(spark, data_dir))


def dimension_conform_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension with trimmed names and one spelling per sensor type and unit."""
    return quality.dimension_conform(_dim(spark, data_dir))


# Reports over silver and gold ---------------------------------------------------


def silver_gold_reconcile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sensor-day classified as matching, differing or missing between gold and silver."""
    return quality.silver_gold_reconcile(_silver(spark, data_dir), _gold(spark, data_dir))


def retired_sensor_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of sensors no longer registered, per sensor."""
    return quality.retired_sensor_rows(_silver(spark, data_dir), _dim(spark, data_dir))


def daily_summary_by_type_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts, sensors, average, maximum and minimum per sensor type."""
    return summary.daily_summary_by_type(_silver(spark, data_dir))


def hourly_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts, average, maximum and minimum per sensor."""
    return summary.hourly_summary(_silver(spark, data_dir))


def weekly_sensor_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly counts, average, maximum and minimum per sensor, weeks starting on Monday."""
    return summary.weekly_sensor_summary(_silver(spark, data_dir))


def unit_normalised_daily_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily summaries per sensor with Fahrenheit readings converted to Celsius."""
    return summary.unit_normalised_daily_summary(_silver(spark, data_dir))


def daily_reading_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and day: readings, distinct times, first and last reading."""
    return summary.daily_reading_counts(_silver(spark, data_dir))


def sensor_latest_reading_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest silver reading of each sensor with its stored name and type."""
    return summary.sensor_latest_reading(_silver(spark, data_dir))


def reading_gaps_query(spark: SparkSession, data_dir: str, min_gap_seconds: int = 21_600) -> DataFrame:
    """Silences longer than a threshold between consecutive readings of a sensor."""
    return series.reading_gaps(_silver(spark, data_dir), min_gap_seconds)


def value_outliers_zscore_query(spark: SparkSession, data_dir: str, threshold: float = 4.0) -> DataFrame:
    """Readings more than a threshold of standard deviations from their sensor's mean."""
    return series.value_outliers_zscore(_silver(spark, data_dir), threshold)


def sensor_period_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per sensor: counts, time range, mean, spread and extremes."""
    return summary.sensor_period_summary(_silver(spark, data_dir))


def silver_partition_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per silver partition: rows, null-timestamp rows, repeated keys and last write."""
    return summary.silver_partition_stats(_silver(spark, data_dir))


def nan_readings_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor-days holding NaN readings that poison gold averages."""
    return summary.nan_readings_report(_silver(spark, data_dir))


def value_histogram_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor type in bins one unit wide."""
    return summary.value_histogram(_silver(spark, data_dir))


def approx_daily_percentiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles per sensor and day, with exact counts."""
    return approx.approx_daily_percentiles(_silver(spark, data_dir))


def sigma_clipped_daily_mean_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily means after repeatedly removing values beyond three standard deviations."""
    return robust.sigma_clipped_daily_mean(_silver(spark, data_dir))


def seasonal_baseline_anomalies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings far from the median of their sensor and hour of day, in units of MAD."""
    return robust.seasonal_baseline_anomalies(_silver(spark, data_dir))


def gap_filled_series_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor on a regular 15-minute grid, carrying the last value into empty slots."""
    return series.gap_filled_series(_silver(spark, data_dir))


def sensor_profile_clustering_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors grouped by the shape of their daily cycle with k-means."""
    return models.sensor_profile_clustering(_silver(spark, data_dir))


def sensor_linear_trend_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend of each sensor's values over time, to spot drift."""
    return models.sensor_linear_trend(_silver(spark, data_dir))


def value_forecast_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly forecasts for each sensor's next day from a trend plus daily cycle model."""
    return models.value_forecast(_silver(spark, data_dir))


def closest_peer_sensor_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each sensor the one whose hourly values follow it most closely."""
    return peers.closest_peer_sensor(_silver(spark, data_dir))
