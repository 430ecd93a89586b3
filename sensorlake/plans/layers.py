"""The layer jobs: dimension setup, bronze, silver and gold, and the full refresh.

Jobs share state only through the tables of a :class:`Lakehouse`. Each takes
its inputs as DataFrames (or table names) and returns the table it wrote,
read back by name.

* bronze: raw text rows of landing files, one load per file name.
* silver: validated readings, one row per (sensor_id, timestamp), latest
  arrival wins, enriched from the dimension and stamped with the run time;
  partitioned by ``sensor_id`` and upserted on the key.
* gold: daily average, maximum and minimum per sensor and UTC day,
  partitioned by ``date``, upserted on (sensor_id, date), then compacted and
  clustered by sensor.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions import MICROS_PER_DAY, utc_day
from sensorlake.operators.dedup import latest_per_key
from sensorlake.operators.enrich import enrich_join, one_registration_per_sensor, stamp_ingestion_time
from sensorlake.operators.layout import compact_and_cluster, scattered_partitions
from sensorlake.operators.merge import align_to, instant, merge_rows, touched_partitions, upsert, write_merged
from sensorlake.operators.registrations import REGISTRATION, enrich_as_of, refreshed_dimension, registration_history, relabelled
from sensorlake.operators.robust import ensure_checkpoint_dir
from sensorlake.operators.summary import GOLD_COLUMNS, daily_summary
from sensorlake.operators.validate import quarantine, valid_timed_readings
from sensorlake.sources.bulk_json import array_objects, array_records
from sensorlake.sources.json_scan import json_array_scan
from sensorlake.sources.landing import BRONZE_COLUMNS, document_rejects, document_rows, landing_documents, landing_rejects, parse_documents
from sensorlake.sources.partitions import is_committed, next_change, replace_partitions
from sensorlake.sources.tables import (
    Lakehouse,
    create_table,
    load_if_absent,
    load_overwrite,
    partitioned_create,
    partitioned_replace,
    written_once,
)

SILVER_KEY = ("sensor_id", "timestamp")
SILVER_COLUMNS = ("sensor_id", "timestamp", "value", "sensor_name", "sensor_type", "unit", "ingestion_time")
DEALT = (*SILVER_KEY, "arrived_at", "value")
GOLD_KEY = ("sensor_id", "date")
SPARE_FILES = 8  # a date that no run touches is rewritten only when that saves many files
READINGS_AT_ONCE = 1_000_000  # sorted by one task while the latest are looked for


def _utc(t: dt.datetime) -> dt.datetime:
    return t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)


def dimension_setup(spark: SparkSession, lake: Lakehouse, source: Callable[[], DataFrame]) -> DataFrame:
    """Create the four layer namespaces and load the dimension once.

    An existing dimension table is kept as it is and ``source`` is not called.
    Layer tables left on storage by an earlier application are attached to
    this session first, so a restarted pipeline resumes instead of loading
    again.
    """
    if lake.root:
        lake.attach(spark)
    else:
        lake.create_layers(spark)
    return load_if_absent(spark, lake.sensor_config, source)


def dimension_file_load(
    spark: SparkSession, lake: Lakehouse, files: Callable[[], DataFrame], schema: str | T.StructType = REGISTRATION
) -> DataFrame:
    """Load the dimension once from registration files, with the declared columns.

    Files that do not parse are recorded in the registration-rejects table.
    ``files`` is not called when the dimension exists. For columns taken from
    the files themselves see ``sources.json_scan.inferred_schema``.
    """

    def source() -> DataFrame:
        read = files()
        load_overwrite(landing_rejects(read), lake.registration_rejects)
        return json_array_scan(read, schema, ())

    return dimension_setup(spark, lake, source)


def dimension_refresh(spark: SparkSession, lake: Lakehouse, files: DataFrame) -> DataFrame:
    """Merge the current registration of every sensor in ``files`` into the dimension.

    The new rows take effect in one catalog change, after they are written.
    Files that do not parse are recorded in the registration-rejects table.
    """
    load_overwrite(landing_rejects(files), lake.registration_rejects)
    return load_overwrite(refreshed_dimension(spark.table(lake.sensor_config), files), lake.sensor_config)


def dimension_history(spark: SparkSession, lake: Lakehouse, files: DataFrame) -> DataFrame:
    """Write every sensor's labels with the period they were valid in, from all registration files.

    Files that do not parse are recorded in the registration-rejects table.
    """
    load_overwrite(landing_rejects(files), lake.registration_rejects)
    return load_overwrite(registration_history(files), lake.sensor_history)


def _append(df: DataFrame, table: str) -> None:
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        df.select(*spark.table(table).columns).write.insertInto(table)
    else:
        create_table(df, table)


def bronze_load(spark: SparkSession, lake: Lakehouse, landing: DataFrame) -> DataFrame:
    """Create the bronze table from landing files, only if it does not exist yet.

    Unparseable files and lines are recorded in the landing-rejects table.
    """
    if not spark.catalog.tableExists(lake.bronze):
        return bronze_append_new_files(spark, lake, landing)
    return spark.table(lake.bronze)


def _start_file_log(spark: SparkSession, lake: Lakehouse) -> None:
    """Begin the log of landing files with those that bronze and the rejects hold, if there is a bronze table."""
    log = spark.createDataFrame([], "file_name string, loaded boolean")
    if spark.catalog.tableExists(lake.bronze):
        known = spark.table(lake.bronze).select("file_name")
        if spark.catalog.tableExists(lake.landing_rejects):
            known = known.union(spark.table(lake.landing_rejects).select("file_name"))
        log = known.where("file_name is not null").distinct().withColumn("loaded", F.lit(True))
    load_overwrite(log, lake.file_log)


def bronze_append_new_files(spark: SparkSession, lake: Lakehouse, landing: DataFrame) -> DataFrame:
    """Append the rows of landing files that were not loaded before, and record what does not parse.

    A log names every file twice: when its load begins and when its rows and
    rejects are stored. Files that an earlier run began but did not finish are
    looked up in both tables, whose appends are all or nothing, and only the
    part still missing is added; otherwise bronze itself is not read. Each
    file is parsed once. A file without a name is loaded under one made from
    its arrival time and content.
    """
    made_name = F.concat(F.lit("unnamed-"), F.sha2(F.concat_ws(" ", F.unix_micros("arrived_at"), "content"), 256))
    landing = landing.withColumn("file_name", F.coalesce("file_name", made_name))
    if not (spark.catalog.tableExists(lake.bronze) and spark.catalog.tableExists(lake.file_log)):
        _start_file_log(spark, lake)
    log = spark.table(lake.file_log)
    begun = log.groupBy("file_name").agg(F.max("loaded").alias("loaded"))
    ensure_checkpoint_dir(spark)
    names = (
        landing.select("file_name")
        .distinct()
        .join(begun, "file_name", "left")
        .where("loaded is null or not loaded")
        .checkpoint()
    )
    unfinished = names.where("loaded is not null").select("file_name")
    resumed = not unfinished.isEmpty()
    _append(names.select("file_name", F.lit(False).alias("loaded")), lake.file_log)
    new = landing.join(names.select("file_name"), "file_name", "left_semi")
    with written_once(parse_documents(landing_documents(new)).drop("doc")) as parsed:
        for table, taken in ((lake.bronze, document_rows), (lake.landing_rejects, document_rejects)):
            missing = parsed
            if resumed and spark.catalog.tableExists(table):
                stored = spark.table(table).select("file_name").join(unfinished, "file_name", "left_semi").checkpoint()
                missing = parsed.join(stored, "file_name", "left_anti")
            _append(taken(missing), table)
    _append(names.select("file_name", F.lit(True).alias("loaded")), lake.file_log)
    return spark.table(lake.bronze)


def bulk_export_load(spark: SparkSession, lake: Lakehouse, path: str) -> DataFrame:
    """Create bronze from one JSON file that holds all rows in one array, however large.

    The objects have the columns of bronze as texts, ``arrived_at`` in UTC. An
    invalid file raises and leaves no table; so does an existing bronze table.
    """
    if spark.catalog.tableExists(lake.bronze):
        raise ValueError(f"table {lake.bronze} already exists")
    with written_once(array_records(spark, path)) as records:
        rows = array_objects(records, BRONZE_COLUMNS)
        arrived = F.concat("arrived_at", F.lit("Z")).cast("timestamp")
        return create_table(rows.withColumn("arrived_at", arrived), lake.bronze)


def silver_source(bronze: DataFrame, dimension: DataFrame, run_time: dt.datetime | None) -> DataFrame:
    """Validated, deduplicated, enriched and stamped readings, one per (sensor_id, timestamp).

    The latest arrival wins, ties to the larger value (NaN largest). A sensor
    registered more than once contributes one registration.
    """
    return _silver_rows(_dealt_readings(bronze), dimension, run_time)


def _dealt_readings(bronze: DataFrame) -> DataFrame:
    """Valid readings dealt by their key over as many tasks as they need, before anything sorts them.

    Only what decides between copies goes along: file names are longer than all the rest.
    """
    tasks = -(-bronze.count() // READINGS_AT_ONCE)
    enough = tasks <= int(bronze.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return valid_timed_readings(bronze).select(*DEALT).repartition(*([] if enough else [tasks]), *SILVER_KEY)


def _silver_rows(valid_timed: DataFrame, dimension: DataFrame, run_time: dt.datetime | None) -> DataFrame:
    latest = latest_per_key(valid_timed.select(*DEALT)).select("sensor_id", "timestamp", "value")
    enriched = enrich_join(latest, one_registration_per_sensor(dimension))
    return stamp_ingestion_time(enriched, run_time).select(*SILVER_COLUMNS)


def silver_initial_build(
    spark: SparkSession, lake: Lakehouse, bronze: DataFrame, dimension: DataFrame, run_time: dt.datetime
) -> DataFrame:
    """First silver run: create the silver table, partitioned by sensor_id."""
    out = partitioned_create(silver_source(bronze, dimension, _utc(run_time)), lake.silver, "sensor_id")
    return out.select(*SILVER_COLUMNS)


def silver_refresh(
    spark: SparkSession, lake: Lakehouse, bronze: DataFrame, dimension: DataFrame, run_time: dt.datetime
) -> DataFrame:
    """Merge all of bronze into silver on (sensor_id, timestamp); create silver if absent."""
    out = upsert(silver_source(bronze, dimension, _utc(run_time)), lake.silver, SILVER_KEY, "sensor_id")
    return out.select(*SILVER_COLUMNS)


def silver_incremental_upsert(
    spark: SparkSession,
    lake: Lakehouse,
    bronze: DataFrame,
    dimension: DataFrame,
    since: dt.datetime,
    run_time: dt.datetime,
) -> DataFrame:
    """Merge into silver only the bronze rows that arrived strictly after ``since``.

    The largest arrival time used is appended to the ``silver.high_water``
    table, which the next run can take as its ``since``.
    """
    recent = bronze.where(F.col("arrived_at") > F.lit(_utc(since)).cast("timestamp"))
    out = upsert(silver_source(recent, dimension, _utc(run_time)), lake.silver, SILVER_KEY, "sensor_id")
    mark = recent.agg(F.max("arrived_at").alias("high_water")).select(
        F.lit("silver").alias("job"), "high_water", F.lit(_utc(run_time)).cast("timestamp").alias("run_time")
    )
    _append(mark, lake.table("silver", "high_water"))
    return out.select(*SILVER_COLUMNS)


def silver_rebuild_from_bronze(
    spark: SparkSession, lake: Lakehouse, bronze: DataFrame, dimension: DataFrame, run_time: dt.datetime
) -> DataFrame:
    """Replace silver wholesale by what bronze implies, to end the drift that upserts accumulate."""
    return partitioned_replace(silver_source(bronze, dimension, _utc(run_time)), lake.silver, "sensor_id")


def silver_as_of_registration(
    spark: SparkSession, lake: Lakehouse, bronze: DataFrame, files: DataFrame, run_time: dt.datetime
) -> DataFrame:
    """Build silver with every reading labelled by the registration that was valid when it was taken.

    A later registration relabels no earlier reading. The history behind the
    labels is stored as well.
    """
    latest = latest_per_key(_dealt_readings(bronze)).select("sensor_id", "timestamp", "value")
    labelled = stamp_ingestion_time(enrich_as_of(latest, dimension_history(spark, lake, files)), _utc(run_time))
    return partitioned_replace(labelled.select(*SILVER_COLUMNS), lake.silver, "sensor_id")


def silver_relabel(spark: SparkSession, lake: Lakehouse, files: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Bring the names, types and units in silver up to date with registration files.

    Only partitions of sensors with outdated labels are rewritten.
    """
    changed = relabelled(spark.table(lake.silver), files, _utc(run_time))
    replace_partitions(changed, lake.silver, "sensor_id")
    return spark.table(lake.silver).select(*SILVER_COLUMNS)


def quarantine_replay(spark: SparkSession, lake: Lakehouse, dimension: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Judge the quarantined rows again and merge those that now pass into silver.

    Rows that still fail stay in quarantine with their present reason. They
    are written only after the merge, so a run stopped in between repeats the
    merge and loses no row.
    """
    held = spark.table(lake.quarantine).drop("reason")
    out = upsert(silver_source(held, dimension, _utc(run_time)), lake.silver, SILVER_KEY, "sensor_id")
    load_overwrite(quarantine(held, dimension).select(*spark.table(lake.quarantine).columns), lake.quarantine)
    return out.select(*SILVER_COLUMNS)


def last_high_water(spark: SparkSession, lake: Lakehouse) -> dt.datetime | None:
    """The latest recorded arrival high-water mark of incremental silver runs."""
    name = lake.table("silver", "high_water")
    if not spark.catalog.tableExists(name):
        return None
    micros = spark.table(name).agg(F.unix_micros(F.max("high_water"))).first()[0]
    return None if micros is None else instant(micros)


def gold_source(silver: DataFrame) -> DataFrame:
    """Daily summary of silver per sensor and UTC day."""
    return daily_summary(silver)


def gold_initial_build(spark: SparkSession, lake: Lakehouse, silver: DataFrame) -> DataFrame:
    """First gold run: write the daily summary partitioned by date, compacted and clustered.

    The rows are written once, already arranged as compaction would leave
    them: few files per date, each a sorted, disjoint range of sensor ids.
    """
    return partitioned_create(gold_source(silver), lake.gold, "date", cluster_by="sensor_id")


def _merge_gold_days(spark: SparkSession, lake: Lakehouse, summary: DataFrame) -> DataFrame:
    """Merge summary rows into gold; touched dates are rewritten compacted and clustered."""
    return upsert(summary, lake.gold, GOLD_KEY, "date", cluster_by="sensor_id").select(*GOLD_COLUMNS)


def gold_refresh(spark: SparkSession, lake: Lakehouse, silver: DataFrame) -> DataFrame:
    """Recompute the summary of all silver and merge it into gold by (sensor_id, date).

    Every date the summary touches is rewritten compacted and clustered by
    sensor in the same write. The other dates keep their files, unless these
    are more than ``SPARE_FILES`` times as many as needed; then they are compacted.
    """
    _merge_gold_days(spark, lake, gold_source(silver))
    scattered = scattered_partitions(spark, lake.gold, "date", most_files=SPARE_FILES)
    return compact_and_cluster(spark, lake.gold, partitions=scattered).select(*GOLD_COLUMNS)


def gold_incremental_days(spark: SparkSession, lake: Lakehouse, silver: DataFrame, since: dt.datetime) -> DataFrame:
    """Recompute only the sensor-days with silver rows written after ``since``.

    Each touched sensor-day is summarised over all of its silver rows, not
    just the new ones, and merged into gold; only touched date partitions
    are rewritten and re-clustered.
    """
    timed = silver.where(F.col("timestamp").isNotNull()).withColumn("_day", utc_day(F.col("timestamp")))
    touched = (
        timed.where(F.col("ingestion_time") > F.lit(_utc(since)).cast("timestamp"))
        .select("sensor_id", "_day")
        .distinct()
    )
    return _recompute_days(spark, lake, timed, touched)


def _recompute_days(spark: SparkSession, lake: Lakehouse, timed: DataFrame, touched: DataFrame) -> DataFrame:
    """Merge the summaries of the ``touched`` (sensor_id, _day) of silver rows with their ``_day`` into gold."""
    rows = timed.join(touched, ["sensor_id", "_day"], "left_semi").drop("_day")
    return _merge_gold_days(spark, lake, gold_source(rows))


def _merge_and_log_changes(spark: SparkSession, lake: Lakehouse, source: DataFrame) -> None:
    """Upsert readings into silver and append what that inserts or changes to the log of reading changes.

    The log is written first and names the change of silver it belongs to, so
    entries of a merge that never took place can be told from the others.
    """
    if not spark.catalog.tableExists(lake.silver):
        partitioned_create(source.where("false"), lake.silver, "sensor_id")
    silver = spark.table(lake.silver)
    with written_once(align_to(source, silver)) as src:
        merged = merge_rows(touched_partitions(silver, "sensor_id", src), src, SILVER_KEY, with_origin=True)
        with written_once(merged) as rows:
            change = next_change(spark, lake.silver)
            other_value = (F.col("_origin") == "matched") & ~F.col("value").eqNullSafe(F.col("_old_value"))
            changed = rows.where((F.col("_origin") == "source") | other_value).select(
                *SILVER_KEY,
                (F.col("_origin") == "source").alias("inserted"),
                F.col("_old_value").alias("old_value"),
                F.col("value").alias("new_value"),
                F.lit(change).alias("change"),
            )
            _append(changed, lake.reading_changes)
            replace_partitions(rows.select(*silver.columns), lake.silver, "sensor_id", folder=change)


def gold_from_changes(
    spark: SparkSession, lake: Lakehouse, bronze: DataFrame, dimension: DataFrame, run_time: dt.datetime
) -> DataFrame:
    """Refresh silver, and bring gold up to date for the sensor-days on which that changed a reading.

    Every inserted reading and every other value is logged. The sensor-days in
    the log are summarised anew, from the partitions and times they lie in;
    recomputing them keeps extremes and non-finite values right, and makes the
    step repeatable. Changes of a run that stopped after silver are carried by
    the next one. Returns one row per such sensor-day: how many readings were
    inserted and replaced, the mean before, and the figures now.
    """
    _merge_and_log_changes(spark, lake, silver_source(bronze, dimension, _utc(run_time)))
    log = spark.table(lake.reading_changes)
    if not spark.catalog.tableExists(lake.carried_changes):
        load_overwrite(spark.createDataFrame([], "change string"), lake.carried_changes)
    logged = log.select("change").distinct().join(spark.table(lake.carried_changes), "change", "left_anti")
    pending = [r.change for r in logged.collect() if is_committed(spark, r.change)]  # one for each run not carried yet
    days = log.where(F.col("change").isin(pending)).groupBy("sensor_id", utc_day(F.col("timestamp")).alias("date")).agg(
        F.count_if("inserted").alias("inserted"), F.count_if(~F.col("inserted")).alias("replaced")
    )
    if not spark.catalog.tableExists(lake.gold):
        gold_initial_build(spark, lake, spark.table(lake.silver).where("false"))
    figures = [c for c in GOLD_COLUMNS if c not in GOLD_KEY]
    before = spark.table(lake.gold).groupBy(*GOLD_KEY).agg(F.max("average_temperature").alias("old_average"))
    with written_once(days.join(before, list(GOLD_KEY), "left")) as changed:
        span = changed.agg(F.unix_micros(F.min("date")).alias("first"), F.unix_micros(F.max("date")).alias("last")).first()
        if span.first is not None:
            timed = touched_partitions(spark.table(lake.silver), "sensor_id", changed).where(
                F.col("timestamp").between(F.timestamp_micros(F.lit(span.first)), F.timestamp_micros(F.lit(span.last + MICROS_PER_DAY - 1)))
            )
            touched = changed.select("sensor_id", F.col("date").alias("_day"))
            _recompute_days(spark, lake, timed.withColumn("_day", utc_day(F.col("timestamp"))), touched)
        now = spark.table(lake.gold).select(*GOLD_COLUMNS)
        report = changed.join(now, list(GOLD_KEY)).select(*GOLD_KEY, "inserted", "replaced", "old_average", *figures)
        load_overwrite(report, lake.changed_days)
    if pending:
        _append(spark.createDataFrame([(c,) for c in pending], "change string"), lake.carried_changes)
    return spark.table(lake.changed_days)


def withdraw_files(
    spark: SparkSession, lake: Lakehouse, arrived_from: dt.datetime, arrived_before: dt.datetime, run_time: dt.datetime
) -> DataFrame:
    """Undo the landing files that arrived from ``arrived_from`` to before ``arrived_before``.

    Readings in silver that a withdrawn row may have written give way to what
    the rest of bronze says of them, or go. Their sensor-days are summarised
    anew in gold, and gold rows left without readings go. The file log keeps
    the names, so later loads skip the files.

    What has to be mended is stored first and cleared last, and bronze loses
    its rows only after gold is right, so a stopped run is completed by the
    next one. Without anything to withdraw no table changes.
    """
    if not spark.catalog.tableExists(lake.file_log):
        _start_file_log(spark, lake)
    bronze, silver = spark.table(lake.bronze), spark.table(lake.silver)
    start, end = (F.lit(_utc(t)).cast("timestamp") for t in (arrived_from, arrived_before))
    faulty = F.coalesce((F.col("arrived_at") >= start) & (F.col("arrived_at") < end), F.lit(False))
    keys = valid_timed_readings(bronze.where(faulty)).select(*SILVER_KEY).distinct().join(silver, list(SILVER_KEY), "left_semi")
    if spark.catalog.tableExists(lake.withdrawn_readings):
        keys = keys.union(spark.table(lake.withdrawn_readings)).distinct()
    touched = load_overwrite(keys, lake.withdrawn_readings)
    remaining = bronze.where(~faulty)
    if not touched.isEmpty():
        readings = valid_timed_readings(remaining).join(touched, list(SILVER_KEY), "left_semi")
        restored = _silver_rows(readings, spark.table(lake.sensor_config), _utc(run_time))
        kept = touched_partitions(silver, "sensor_id", touched).join(touched, list(SILVER_KEY), "left_anti")
        with written_once(kept.unionByName(align_to(restored, silver))) as rows:
            replace_partitions(rows, lake.silver, "sensor_id", touched)
        _resummarise_days(spark, lake, touched.select("sensor_id", utc_day(F.col("timestamp")).alias("date")).distinct())
    if not bronze.where(faulty).isEmpty():
        load_overwrite(remaining, lake.bronze)
    load_overwrite(touched.where("false"), lake.withdrawn_readings)
    return spark.table(lake.gold).select(*GOLD_COLUMNS)


def _resummarise_days(spark: SparkSession, lake: Lakehouse, days: DataFrame) -> None:
    """Make gold agree with silver on ``days`` (sensor_id, date), also where silver has no reading left."""
    key = list(GOLD_KEY)
    with written_once(days) as touched:
        timed = touched_partitions(spark.table(lake.silver), "sensor_id", touched).withColumn("date", utc_day(F.col("timestamp")))
        with written_once(gold_source(timed.join(touched, key, "left_semi").drop("date"))) as figures:
            gold = touched_partitions(spark.table(lake.gold), "date", touched)
            updated = gold.join(touched, key, "left_semi").select(*key).join(figures, key)
            rows = gold.join(touched, key, "left_anti").unionByName(align_to(updated, gold))
            rows = rows.unionByName(align_to(figures.join(gold, key, "left_anti"), gold))
            write_merged(rows, lake.gold, "date", "sensor_id", touched)


def gold_backfill_range(
    spark: SparkSession, lake: Lakehouse, silver: DataFrame, first_day: dt.datetime, last_day: dt.datetime
) -> DataFrame:
    """Recompute gold for the UTC days ``first_day`` to ``last_day`` inclusive and merge them."""
    start = F.lit(_utc(first_day)).cast("timestamp")
    end = F.timestamp_micros(F.unix_micros(F.lit(_utc(last_day)).cast("timestamp")) + F.lit(MICROS_PER_DAY))
    rows = silver.where((F.col("timestamp") >= start) & (F.col("timestamp") < end))
    return _merge_gold_days(spark, lake, gold_source(rows))


def quarantine_job(spark: SparkSession, lake: Lakehouse, bronze: DataFrame, dimension: DataFrame) -> DataFrame:
    """Replace the quarantine table by every bronze row that silver rejects now, with its reason.

    A rerun changes nothing, and rows that pass after a fix leave the table.
    """
    return load_overwrite(quarantine(bronze, dimension), lake.quarantine)


def full_refresh(
    spark: SparkSession,
    lake: Lakehouse,
    landing: DataFrame,
    dimension_source: Callable[[], DataFrame],
    run_time: dt.datetime,
) -> DataFrame:
    """Landing files to gold: setup if needed, append new files, refresh silver and gold.

    Each step reads what the previous one wrote; an exception stops the run
    before later tables are touched.
    """
    dimension_setup(spark, lake, dimension_source)
    bronze = bronze_append_new_files(spark, lake, landing)
    silver = silver_refresh(spark, lake, bronze, spark.table(lake.sensor_config), run_time)
    return gold_refresh(spark, lake, silver)


def first_full_load(
    spark: SparkSession, lake: Lakehouse, registrations: DataFrame, landing: DataFrame, run_time: dt.datetime
) -> DataFrame:
    """Registration and landing files to all four tables of an empty lakehouse.

    Run again, it completes what a stopped run left out and changes no gold row.
    """
    dimension = dimension_file_load(spark, lake, lambda: registrations)
    bronze = bronze_append_new_files(spark, lake, landing)
    silver = silver_refresh(spark, lake, bronze, dimension, run_time)
    return gold_refresh(spark, lake, silver)


def incremental_refresh(spark: SparkSession, lake: Lakehouse, landing: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Carry new landing files through bronze and silver to the gold days they touch.

    For each reading that a new file holds, the latest arrival in all of
    bronze is merged into silver, so a file loaded late overrides nothing
    newer. A log names the files carried as far as gold; a run that stopped
    earlier leaves its files to the next one. Files loaded before the first
    run count as carried.
    """
    if not spark.catalog.tableExists(lake.carried_log):
        if not (spark.catalog.tableExists(lake.bronze) and spark.catalog.tableExists(lake.file_log)):
            _start_file_log(spark, lake)
        load_overwrite(spark.table(lake.file_log).where("loaded").select("file_name").distinct(), lake.carried_log)
    bronze = bronze_append_new_files(spark, lake, landing)
    loaded = spark.table(lake.file_log).where("loaded").select("file_name").distinct()
    pending = loaded.join(spark.table(lake.carried_log), "file_name", "left_anti").checkpoint()
    if not pending.isEmpty():
        dimension = spark.table(lake.sensor_config)
        known = dimension.select(F.col("sensor_id").try_cast("int").alias("sensor_id"))
        fresh = valid_timed_readings(bronze.join(pending, "file_name", "left_semi"))
        touched = fresh.select(*SILVER_KEY).distinct().join(known, "sensor_id", "left_semi").checkpoint()
        readings = valid_timed_readings(bronze).join(touched, list(SILVER_KEY), "left_semi")
        silver = upsert(_silver_rows(readings, dimension, _utc(run_time)), lake.silver, SILVER_KEY, "sensor_id")
        days = touched.select("sensor_id", utc_day(F.col("timestamp")).alias("_day")).distinct()
        timed = silver.where(F.col("timestamp").isNotNull()).withColumn("_day", utc_day(F.col("timestamp")))
        _recompute_days(spark, lake, timed, days)
        _append(pending, lake.carried_log)
    return spark.table(lake.gold).select(*GOLD_COLUMNS)
