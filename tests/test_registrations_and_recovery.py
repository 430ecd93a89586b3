"""Registration files, relabelling, rebuilds, replays and the end-to-end loads."""

import datetime as dt
import json
from collections import Counter

import pytest

from sensorlake.operators.quality import silver_bronze_reconcile
from sensorlake.operators.registrations import current_registrations, refreshed_dimension
from sensorlake.plans import layers
from sensorlake.plans import queries as q
from sensorlake.sources.tables import fresh_lakehouse

UTC = dt.timezone.utc
DAY = dt.datetime(2024, 3, 1, tzinfo=UTC)
FILES = "file_name string, arrived_at timestamp, content string"
DIMENSION = "sensor_id long, sensor_name string, sensor_type string, unit string"
SILVER = "sensor_id int, timestamp timestamp, value float, sensor_name string, sensor_type string, unit string, ingestion_time timestamp"


def _counts(df):
    return Counter(tuple("NaN" if v != v else v for v in r) for r in df.collect())


def _sensor(number, name, **more):
    return {"sensor_id": number, "sensor_name": name, "sensor_type": "T", "unit": "C"} | more


@pytest.fixture
def files(spark):
    """Made-up registration files: two renames, a quoted id, a broken file and one with trailing text."""
    rows = [
        ("a.json", DAY, json.dumps([_sensor(1, "old"), _sensor(2, "two", installed_at="2024-02-01T06:00:00.5")])),
        ("b.json", DAY + dt.timedelta(1), json.dumps([_sensor(1, "x"), _sensor(1, "new", unit=None), _sensor("3", "quoted")], indent=2)),
        ("c.json", DAY + dt.timedelta(2), '[{"sensor_id": 1, "sensor_name": "broken"}'),
        ("d.json", DAY + dt.timedelta(2), "[] []"),
        ("e.json", DAY + dt.timedelta(2), "[]"),
    ]
    return spark.createDataFrame(rows, FILES)


def test_dimension_is_loaded_from_files_once(spark, files):
    lake = fresh_lakehouse(spark, "register")
    out = layers.dimension_file_load(spark, lake, lambda: files)
    assert [f.dataType.simpleString() for f in out.schema] == ["string", "bigint", "string", "string", "timestamp"]
    assert sorted((r.sensor_name, r.sensor_id) for r in out.collect() if r.sensor_id) == [("new", 1), ("old", 1), ("two", 2), ("x", 1)]
    assert out.where("sensor_id is null").count() == 1
    assert out.where("installed_at = timestamp'2024-02-01 06:00:00.5Z'").count() == 1
    assert sorted(r.file_name for r in spark.table(lake.registration_rejects).collect()) == ["c.json", "d.json"]
    assert layers.dimension_file_load(spark, lake, lambda: pytest.fail("read again")).count() == 5


def test_latest_registration_is_merged(spark, files):
    assert sorted((r.sensor_id, r.sensor_name, r.unit) for r in current_registrations(files).collect()) == [(1, "new", None), (2, "two", "C")]
    old = spark.createDataFrame([(1, "a", "T", "C"), (1, "b", "T", "C"), (9, "nine", None, None)], DIMENSION)
    once = refreshed_dimension(old, files)
    expected = Counter({(1, "new", "T", None): 2, (2, "two", "T", "C"): 1, (9, "nine", None, None): 1})
    assert _counts(once) == expected == _counts(refreshed_dimension(once, files))


def _stored_silver(spark, lake, rows):
    lake.create_layers(spark)
    q._stage(spark.createDataFrame(rows, SILVER), lake.silver, "sensor_id")


def test_relabelling_touches_only_outdated_rows(spark, files):
    lake = fresh_lakehouse(spark, "relabel")
    rows = [
        (1, DAY, 1.0, "old", "T", "C", DAY),
        (1, None, float("nan"), "new", "T", None, DAY),
        (2, DAY, 2.0, "two", "T", "C", DAY),
        (9, DAY, 3.0, None, None, None, DAY),
    ]
    _stored_silver(spark, lake, rows)
    out = _counts(layers.silver_relabel(spark, lake, files, DAY + dt.timedelta(9)))
    naive = DAY.replace(tzinfo=None)
    assert out == Counter([
        (1, naive, 1.0, "new", "T", None, naive + dt.timedelta(9)),
        (1, None, "NaN", "new", "T", None, naive),
        (2, naive, 2.0, "two", "T", "C", naive),
        (9, naive, 3.0, None, None, None, naive),
    ])
    assert _counts(layers.silver_relabel(spark, lake, files, DAY + dt.timedelta(10))) == out


def test_reconcile_classes_every_reading_once(spark):
    nan, hour = float("nan"), dt.timedelta(hours=1)
    rows = [(1, DAY, 1.0), (1, DAY, 1.0), (1, DAY + hour, nan), (1, DAY + 2 * hour, 5.0), (1, DAY + 2 * hour, 6.0), (1, DAY + 4 * hour, 7.0), (1, None, 8.0)]
    silver = spark.createDataFrame(rows, "sensor_id int, timestamp timestamp, value float")
    expected = spark.createDataFrame([(1, DAY, 1.0), (1, DAY + hour, nan), (1, DAY + 2 * hour, 5.0), (1, DAY + 3 * hour, 9.0)], silver.schema)
    out = silver_bronze_reconcile(silver, expected)
    assert [tuple(r)[2:] for r in out.collect()] == [(2, 1, 1, 1, 2)]
    assert out.columns == ["sensor_id", "date", "matching", "stale", "missing", "unsupported", "repeated"]


def test_rebuilt_silver_agrees_with_bronze(spark, small_dir):
    silver = q.silver_rebuild_from_bronze_query(spark, small_dir)
    expected = layers.silver_source(q._raw(spark, small_dir), q._dim(spark, small_dir), q.RUN_TIME)
    assert _counts(silver) == _counts(expected)
    report = silver_bronze_reconcile(silver, expected)
    assert report.where("stale + missing + unsupported + repeated > 0").isEmpty()


def test_replay_empties_the_quarantine_of_what_passes(spark, small_dir):
    lake = fresh_lakehouse(spark, "replay")
    lake.create_layers(spark)
    dimension = q._dim(spark, small_dir)
    q._stage(q._silver(spark, small_dir), lake.silver, "sensor_id")
    held = q.read_input(spark, small_dir, "quarantined_readings")
    q._stage(held, lake.quarantine)
    once = _counts(layers.quarantine_replay(spark, lake, dimension, q.RUN_TIME))
    left = spark.table(lake.quarantine)
    passed = layers.valid_timed_readings(held).join(dimension.selectExpr("int(sensor_id) sensor_id"), "sensor_id", "left_semi")
    assert left.columns == held.columns and 0 < left.count() == held.count() - passed.count()
    assert sum(n for r, n in once.items() if r[-1] == q.RUN_TIME.replace(tzinfo=None)) >= passed.select("sensor_id", "timestamp").distinct().count() > 0
    assert _counts(layers.quarantine_replay(spark, lake, dimension, q._now())) == once


def test_first_load_can_run_again(spark, small_dir):
    lake = fresh_lakehouse(spark, "first")
    inputs = q._registrations(spark, small_dir), q._landing(spark, small_dir)
    once = _counts(layers.first_full_load(spark, lake, *inputs, q._now()))
    assert once and _counts(layers.first_full_load(spark, lake, *inputs, q._now())) == once


def test_incremental_refresh_completes_a_stopped_run(spark, monkeypatch):
    """A late file with an older arrival overrides nothing; gold outside the touched day stays."""
    lake = fresh_lakehouse(spark, "incremental")
    lake.create_layers(spark)
    hour = dt.timedelta(hours=1)
    bronze = [("old", DAY + 5 * hour, "2024-03-01 00:00:00", "1", "4"), ("old", DAY + 5 * hour, "2024-03-02 00:00:00", "1", "9")]
    q._stage(spark.createDataFrame(bronze, "file_name string, arrived_at timestamp, timestamp string, sensor_id string, value string"), lake.bronze)
    q._stage(spark.createDataFrame([(1, "a", "T", "C"), (1, "b", "T", "C")], DIMENSION), lake.sensor_config)
    q._stage(spark.createDataFrame([(1, DAY, 4.0, "a", "T", "C", DAY)], SILVER), lake.silver, "sensor_id")
    gold = [(1, DAY, 0.0, 0.0, 0.0), (1, DAY + 24 * hour, 1.0, 1.0, 1.0)]
    q._stage(spark.createDataFrame(gold, "sensor_id int, date timestamp, average_temperature double, max_temperature float, min_temperature float"), lake.gold, "date")
    late = '[{"timestamp":"2024-03-01 00:00:00","sensor_id":1,"value":100},{"timestamp":"2024-03-01 01:00:00","sensor_id":1,"value":6}]'
    landing = spark.createDataFrame([("late.json", DAY + 2 * hour, late)], FILES)

    def stopped(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(layers, "_recompute_days", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        layers.incremental_refresh(spark, lake, landing, DAY)
    monkeypatch.undo()
    for _ in range(2):
        out = layers.incremental_refresh(spark, lake, landing, DAY).select("date", "average_temperature", "max_temperature")
        assert sorted(tuple(r)[1:] for r in out.collect()) == [(1.0, 1.0), (5.0, 6.0)]
