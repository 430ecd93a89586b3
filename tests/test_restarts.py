"""Jobs that were stopped part way, or run again, and streams of several micro-batches."""

import datetime as dt
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sensorlake.operators.summary import daily_summary
from sensorlake.plans import layers
from sensorlake.sources.landing import landing_rejects, parse_landing
from sensorlake.sources.tables import Lakehouse, fresh_lakehouse

UTC = dt.timezone.utc
ARRIVED = dt.datetime(2024, 3, 2, tzinfo=UTC)
LANDING = "file_name string, arrived_at timestamp, content string"

# Made-up landing files: one with a broken line, one broken as a whole, one sound.
FILES = [
    ("a.jsonl", ARRIVED, '{"timestamp":"2024-03-01 00:00:00","sensor_id":1,"value":1.5}\n{"value":'),
    ("b.json", ARRIVED, '[{"value":1}'),
    ("c.json", ARRIVED, '[{"timestamp":"2024-03-01 01:00:00","sensor_id":2,"value":2.5}]'),
]


def _counts(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture
def lake(spark):
    lake = fresh_lakehouse(spark, "restart")
    lake.create_layers(spark)
    return lake


def _forget_tables(spark, lake):
    """Leave the files of a lakehouse on storage without a catalog, as a new application finds them."""
    for name in lake.layer_tables():
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_half_written_tables_are_loaded_again(spark, lake):
    dim = spark.range(8).select(F.col("id").cast("int").alias("sensor_id"), F.lit("x").alias("sensor_name"))
    half = f"{lake.root}/{lake.namespace('dimensions')}.db/sensor_config"
    # the folder of a write that never committed: some rows, no marker
    quiet = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    dim.where("sensor_id < 3").write.option(quiet, "false").parquet(half)
    assert layers.dimension_setup(spark, lake, lambda: dim).count() == 8
    _forget_tables(spark, lake)
    assert layers.dimension_setup(spark, Lakehouse(lake.env, lake.root), lambda: dim.limit(0)).count() == 8


def test_rejects_are_recorded_once(spark, lake):
    files = spark.createDataFrame(FILES, LANDING)
    layers.bronze_append_new_files(spark, lake, files.where("file_name = 'c.json'"))
    for _ in range(2):
        bronze = layers.bronze_append_new_files(spark, lake, files)
        assert sorted(r.file_name for r in bronze.collect()) == ["a.jsonl", "c.json"]
        rejects = spark.table(lake.landing_rejects).collect()
        assert sorted((r.file_name, r.line) for r in rejects) == [("a.jsonl", 2), ("b.json", None)]


@pytest.mark.parametrize("stop_at", [0, 1, 2, 3])
def test_a_stopped_load_is_completed(spark, lake, monkeypatch, stop_at):
    files = spark.createDataFrame(FILES, LANDING)
    layers.bronze_append_new_files(spark, lake, files.where("file_name = 'c.json'"))
    append, calls = layers._append, []

    def stopping(df, table):
        if len(calls) == stop_at:
            raise RuntimeError("stopped")
        calls.append(table)
        append(df, table)

    monkeypatch.setattr(layers, "_append", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        layers.bronze_append_new_files(spark, lake, files)
    monkeypatch.undo()
    _forget_tables(spark, lake)
    lake.attach(spark)
    bronze = layers.bronze_append_new_files(spark, lake, files)
    assert _counts(bronze) == _counts(parse_landing(files))
    assert _counts(spark.table(lake.landing_rejects)) == _counts(landing_rejects(files))


def test_loading_new_files_does_not_read_bronze(spark, lake, monkeypatch):
    files = spark.createDataFrame(FILES, LANDING)
    layers.bronze_append_new_files(spark, lake, files.where("file_name = 'c.json'"))
    plans, append = [], layers._append

    def seen(df, table):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        append(df, table)

    monkeypatch.setattr(layers, "_append", seen)
    layers.bronze_append_new_files(spark, lake, files)
    assert len(plans) == 4 and not any(lake.bronze in p for p in plans)


def test_quarantine_can_run_again(spark, lake):
    bronze = spark.createDataFrame([("f", ARRIVED, "2024-03-01 00:00:00", "x", "1")], "file_name string, arrived_at timestamp, timestamp string, sensor_id string, value string")
    dim = spark.createDataFrame([(1,)], "sensor_id int")
    assert [layers.quarantine_job(spark, lake, bronze, dim).count() for _ in range(2)] == [1, 1]
