"""Instants that local clocks repeat, strict JSON, and comparisons with NaN."""

import datetime as dt
import math
import time

import pytest
from pyspark.sql import functions as F

from sensorlake.operators.merge import in_partitions, partition_values, upsert
from sensorlake.operators.models import reading_anomaly_model
from sensorlake.operators.quality import _close
from sensorlake.sources.landing import landing_rejects, parse_landing
from sensorlake.sources.tables import fresh_lakehouse, partitioned_create

UTC = dt.timezone.utc


@pytest.fixture
def berlin(monkeypatch):
    monkeypatch.setenv("TZ", "Europe/Berlin")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def test_upsert_keeps_other_rows_of_a_repeated_hour(spark, berlin):
    lake = fresh_lakehouse(spark, "instants")
    lake.create_layers(spark)
    day = F.timestamp_micros(F.lit(1729987200000000))  # 2024-10-27 00:00 UTC, 02:00 in Berlin for the first time
    rows = spark.createDataFrame([(1, 1.0), (2, 2.0)], "sensor_id int, v double").withColumn("date", day)
    partitioned_create(rows, lake.gold, "date")
    assert partition_values(rows, "date") == [dt.datetime(2024, 10, 27, tzinfo=UTC)]
    assert in_partitions(rows, "date", partition_values(rows, "date")).count() == 2
    out = upsert(rows.where("sensor_id = 1").withColumn("v", F.lit(9.0)), lake.gold, ["sensor_id", "date"], "date")
    assert {r.sensor_id: r.v for r in out.collect()} == {1: 9.0, 2: 2.0}


# made-up documents, most of them deliberately broken
ARRAYS = {
    '[{"value":1}] [{"value":2}]': None,
    "[{'value':1}]": None,
    '[{"value":NaN}]': None,
    '[{"value":01}]': None,
    '{"value":1}': None,
    '[{"value":22.40},{"value":1e3}]': ["22.40", "1e3"],
    '[{"value":12345678901234567890.123}]': ["12345678901234567890.123"],
    '[{"value":"a \\"1\\" , 2"},{"value":-0.50}]': ['a "1" , 2', "-0.50"],
    "[]": [],
}


@pytest.mark.parametrize("content", ARRAYS)
def test_array_files_are_valid_as_a_whole(spark, content):
    files = spark.createDataFrame([("a.json", content)], "file_name string, content string").withColumn("arrived_at", F.lit(None).cast("timestamp"))
    assert [r.value for r in parse_landing(files).collect()] == (ARRAYS[content] or [])
    assert landing_rejects(files).count() == (ARRAYS[content] is None)


def test_only_invalid_lines_are_rejected(spark):
    text = '{"value":7.10}\n{"value":1}{"value":2}\n{"value":3}'
    files = spark.createDataFrame([("a.jsonl", text)], "file_name string, content string").withColumn("arrived_at", F.lit(None).cast("timestamp"))
    assert [r.value for r in parse_landing(files).collect()] == ["7.10", "3"]
    assert [r.line for r in landing_rejects(files).collect()] == [2]


def test_only_finite_values_can_be_near(spark):
    values = [1.0, 1.0 + 1e-9, 2.0, math.nan, math.inf, -math.inf]
    rows = spark.createDataFrame([(a, b) for a in values for b in values], "a double, b double")
    for r in rows.select("a", "b", _close(F.col("a"), F.col("b"), 1e-6).alias("close")).collect():
        same = r.a == r.b or (math.isnan(r.a) and math.isnan(r.b))
        near = math.isfinite(r.a) and math.isfinite(r.b) and abs(r.a - r.b) <= 1e-6 * max(abs(r.a), abs(r.b))
        assert r.close == (same or near), (r.a, r.b)


def test_anomaly_scores_of_a_small_history(spark):
    at = dt.datetime(2024, 3, 1, 5, tzinfo=UTC)
    history = [(1, at, float(v), "Temperature") for v in (10, 11, 12, 13, 14)]
    silver = spark.createDataFrame(history, "sensor_id int, timestamp timestamp, value float, sensor_type string")
    new = spark.createDataFrame([(1, at, 12.0), (1, at, 40.0), (2, at, 13.0)], "sensor_id int, timestamp timestamp, value float")
    found = reading_anomaly_model(silver, new)
    rows = {(r.sensor_id, r.value): (r.expected, r.is_anomaly) for r in found.collect()}
    assert rows == {(1, 12.0): (12.0, False), (1, 40.0): (12.0, True), (2, 13.0): (12.0, False)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BuildLeft, LeftOuter" not in plan
