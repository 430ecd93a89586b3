"""Layer jobs: brute-force silver, idempotent reruns, layout laws, late readings, streams."""

import datetime as dt
import os
from collections import Counter, defaultdict
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sensorlake.operators.validate import valid_timed_readings
from sensorlake.plans import layers
from sensorlake.plans import queries as q
from sensorlake.sources.tables import fresh_lakehouse

UTC = dt.timezone.utc
RUN = dt.datetime(2024, 5, 1, tzinfo=UTC)
COLS = ["sensor_id", "timestamp", "value", "sensor_name", "sensor_type", "unit"]


@pytest.fixture(scope="module")
def d(data_root):
    return os.path.join(data_root, "sf0.001")


def _lake(spark):
    lake = fresh_lakehouse(spark, "test")
    lake.create_layers(spark)
    return lake


def _cell(v):
    return "NaN" if isinstance(v, float) and v != v else v


def _rows(df, cols):
    return Counter(tuple(_cell(v) for v in r) for r in df.select(*cols).collect())


def test_silver_initial_build_matches_brute_force(spark, d):
    raw = q.read_input(spark, d, "raw_readings")
    dim = q.read_input(spark, d, "sensor_config")
    lake = _lake(spark)
    out = layers.silver_initial_build(spark, lake, raw, dim, RUN)
    registered = {r.sensor_id: r for r in dim.collect()}
    best = {}
    for r in valid_timed_readings(raw).collect():
        if r.sensor_id not in registered:
            continue
        key = (r.sensor_id, r.timestamp)
        rank = (r.arrived_at, float("inf") if r.value != r.value else r.value)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r.value)
    got = {(r.sensor_id, r.timestamp): r for r in out.collect()}
    assert set(got) == set(best)
    for key, (_, value) in best.items():
        assert got[key].value == value or (value != value and got[key].value != got[key].value)
        assert got[key].ingestion_time == RUN.replace(tzinfo=None)
    assert {r.ingestion_time for r in got.values()} == {RUN.replace(tzinfo=None)}


def test_silver_refresh_rerun_changes_nothing(spark, d):
    raw = q.read_input(spark, d, "raw_readings")
    dim = q.read_input(spark, d, "sensor_config")
    lake = _lake(spark)
    layers.silver_initial_build(spark, lake, raw, dim, RUN)
    before = _rows(spark.table(lake.silver), COLS + ["ingestion_time"])
    after = _rows(layers.silver_refresh(spark, lake, raw, dim, RUN), COLS + ["ingestion_time"])
    assert before == after


def _files_by_partition(spark, table, part):
    files = defaultdict(list)
    for f in spark.table(table).inputFiles():
        key = [seg for seg in f.split("/") if seg.startswith(f"{part}=")][0]
        files[key].append(unquote(f).replace("file://", "").replace("file:", ""))
    return files


def _assert_sorted_disjoint(files):
    ranges = []
    for f in files:
        ids = pq.ParquetFile(f).read(columns=["sensor_id"]).column("sensor_id").to_pylist()
        ids = [i for i in ids if i is not None]
        assert ids == sorted(ids)
        if ids:
            ranges.append((ids[0], ids[-1]))
    ranges.sort()
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_gold_refresh_writes_clustered_dates(spark, d):
    lake = _lake(spark)
    gold = q.read_input(spark, d, "daily_sensor_summary")
    gold.repartition(8).write.format("parquet").partitionBy("date").saveAsTable(lake.gold)
    before = _files_by_partition(spark, lake.gold, "date")
    silver = q.read_input(spark, d, "measurements")
    layers.gold_refresh(spark, lake, silver)
    names = {
        "date=__HIVE_DEFAULT_PARTITION__" if v is None else f"date={v:%Y-%m-%d %H:%M:%S}"
        for v in [r[0] for r in layers.gold_source(silver).select("date").distinct().collect()]
    }
    after = _files_by_partition(spark, lake.gold, "date")
    touched = [part for part in after if unquote(unquote(part)) in names]
    assert touched
    for part in touched:
        _assert_sorted_disjoint(after[part])
    for part in set(after) - set(touched):
        assert sorted(after[part]) == sorted(before[part])


def test_compact_and_cluster_laws(spark, d):
    lake = _lake(spark)
    gold = q.read_input(spark, d, "daily_sensor_summary")
    gold.repartition(8).write.format("parquet").partitionBy("date").saveAsTable(lake.gold)
    before_rows = _rows(spark.table(lake.gold), gold.columns)
    before_files = _files_by_partition(spark, lake.gold, "date")
    from sensorlake.operators.layout import compact_and_cluster

    out = compact_and_cluster(spark, lake.gold)
    assert _rows(out, gold.columns) == before_rows
    after_files = _files_by_partition(spark, lake.gold, "date")
    assert set(after_files) == set(before_files)
    for part, files in after_files.items():
        assert len(files) <= len(before_files[part])
        ranges = []
        for f in files:
            ids = pq.ParquetFile(f).read(columns=["sensor_id"]).column("sensor_id").to_pylist()
            ids = [i for i in ids if i is not None]
            assert ids == sorted(ids)
            if ids:
                ranges.append((ids[0], ids[-1]))
        ranges.sort()
        assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_late_reading_changes_only_its_day(spark, d):
    raw = q.read_input(spark, d, "raw_readings")
    dim = q.read_input(spark, d, "sensor_config")
    lake = _lake(spark)
    layers.dimension_setup(spark, lake, lambda: dim)
    raw.write.format("parquet").saveAsTable(lake.bronze)
    silver = layers.silver_refresh(spark, lake, spark.table(lake.bronze), spark.table(lake.sensor_config), RUN)
    gold_before = _rows(layers.gold_refresh(spark, lake, silver), ["sensor_id", "date", "average_temperature"])
    sensor = dim.orderBy("sensor_id").first().sensor_id
    # A made-up late reading for a day that gold already holds.
    late = spark.createDataFrame(
        [("landing/late.jsonl", dt.datetime(2024, 5, 2, tzinfo=UTC),
          '{"timestamp": "2024-03-12 12:00:00", "sensor_id": %d, "value": 1000.0}' % sensor)],
        "file_name string, arrived_at timestamp, content string",
    )
    bronze = layers.bronze_append_new_files(spark, lake, late)
    silver = layers.silver_refresh(spark, lake, bronze, spark.table(lake.sensor_config), RUN)
    gold_after = _rows(layers.gold_refresh(spark, lake, silver), ["sensor_id", "date", "average_temperature"])
    changed = (gold_before - gold_after) + (gold_after - gold_before)
    assert changed
    assert {(k[0], k[1]) for k in changed} == {(sensor, dt.datetime(2024, 3, 12))}
    again = layers.bronze_append_new_files(spark, lake, late)
    assert again.where(F.col("file_name") == "landing/late.jsonl").count() == 1


def test_many_readings_are_sorted_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(layers, "READINGS_AT_ONCE", 5)
    rows = [("a.json", RUN, f"2024-03-01 00:00:{k % 50:02d}", "7", str(k)) for k in range(100)]
    bronze = spark.createDataFrame(rows, "file_name string, arrived_at timestamp, timestamp string, sensor_id string, value string")
    dimension = spark.createDataFrame([(7, "roof", "temperature", "C")], "sensor_id int, sensor_name string, sensor_type string, unit string")
    silver = layers.silver_source(bronze, dimension, RUN)
    assert {r.value for r in silver.collect()} == set(range(50, 100))
    plan = silver._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(sensor_id" in plan and ", 20), REPARTITION_BY_NUM" in plan
