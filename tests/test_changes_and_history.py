"""Gold from logged changes, labels valid at reading time, and partitions that move to new folders."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from sensorlake.operators.layout import compact_and_cluster, scattered_partitions
from sensorlake.operators.merge import upsert
from sensorlake.operators.summary import daily_summary
from sensorlake.plans import layers
from sensorlake.sources import partitions
from sensorlake.sources.partitions import replaced_folders
from sensorlake.sources.tables import Lakehouse, fresh_lakehouse, partitioned_create

UTC = dt.timezone.utc
RUN = dt.datetime(2024, 5, 1, tzinfo=UTC)
BRONZE = "file_name string, arrived_at timestamp, timestamp string, sensor_id string, value string"


@pytest.fixture
def lake(spark):
    lake = fresh_lakehouse(spark, "changes")
    lake.create_layers(spark)
    return lake


def rows_of(df):
    return sorted(map(repr, df.collect()))


def readings(spark, rng, n, arrived):
    """Made-up bronze rows on three days of five sensors, with values that poison a mean among them."""
    values = ["1.5", "2", "-7.25", "100", "NaN", "Infinity", "3"]
    rows = [
        ("f", arrived, f"2024-03-0{rng.randint(1, 3)} 0{rng.randint(0, 5)}:00:00", str(rng.randint(1, 5)), rng.choice(values)) for _ in range(n)
    ]
    return spark.createDataFrame(rows, BRONZE)


def test_gold_from_changes_equals_a_full_summary(spark, lake, monkeypatch):
    rng = random.Random(3)
    dimension = spark.createDataFrame([(k, "s", "t", "u") for k in range(1, 6)], "sensor_id long, sensor_name string, sensor_type string, unit string")
    bronze = None
    for turn in range(4):
        new = readings(spark, rng, 25, dt.datetime(2024, 4, 1 + turn, tzinfo=UTC))
        bronze = new if bronze is None else bronze.union(new)
        before = {(r.sensor_id, r.timestamp): r.value for r in spark.table(lake.silver).collect()} if turn else {}
        if turn == 2:  # a run that stops after silver
            merge = layers._recompute_days
            monkeypatch.setattr(layers, "_recompute_days", lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                layers.gold_from_changes(spark, lake, bronze, dimension, RUN)
            monkeypatch.setattr(layers, "_recompute_days", merge)
        report = layers.gold_from_changes(spark, lake, bronze, dimension, RUN).collect()
        after = {(r.sensor_id, r.timestamp): r.value for r in spark.table(lake.silver).collect()}
        assert sum(r.inserted for r in report) == len(after.keys() - before.keys())
        assert sum(r.replaced for r in report) == sum(repr(before[k]) != repr(after[k]) for k in before)
        full = daily_summary(spark.table(lake.silver))
        assert rows_of(spark.table(lake.gold).select(*full.columns)) == rows_of(full)
        assert layers.gold_from_changes(spark, lake, bronze, dimension, RUN).count() == 0


def registration_files(spark):
    """Made-up registration files: renames, a sensor twice in one file, two files at one time, a broken file."""
    day = lambda d: dt.datetime(2024, 3, d, tzinfo=UTC)
    one = lambda i, name, unit="ppm": {"sensor_id": i, "sensor_name": name, "sensor_type": "CO2", "unit": unit}
    files = [
        ("a", day(1), [one(1, "x"), one(2, "y")]),
        ("b", day(3), [one(1, "x")]),
        ("c", day(5), [one(1, "z"), one(1, None)]),
        ("d", day(5), [one(2, "late")]),
        ("c2", day(5), [one(2, "lost")]),
        ("e", day(7), [one(1, "x"), {"sensor_id": None}]),
    ]
    rows = [(n, t, json.dumps(objects)) for n, t, objects in files] + [("f", day(8), '[{"sensor_id": 1,')]
    return spark.createDataFrame(rows, "file_name string, arrived_at timestamp, content string")


def test_history_has_a_row_for_every_period(spark, lake):
    found = layers.dimension_history(spark, lake, registration_files(spark)).orderBy("sensor_id", "valid_from").collect()
    periods = [(r.sensor_id, r.sensor_name, r.valid_from.day, r.valid_to and r.valid_to.day) for r in found]
    assert periods == [(1, "x", 1, 5), (1, None, 5, 7), (1, "x", 7, None), (2, "y", 1, 5), (2, "late", 5, None)]
    assert [r.file_name for r in spark.table(lake.registration_rejects).collect()] == ["f"]


def test_labels_are_those_of_the_reading_time(spark, lake):
    times = [f"2024-0{m}-{d:02d} 00:00:00" for m, d in ((2, 28), (3, 1), (3, 4), (3, 5), (3, 6), (3, 7), (3, 30))]
    raw = spark.createDataFrame([("r", RUN, t, str(s), "1") for t in times for s in (1, 2, 3)], BRONZE)
    silver = layers.silver_as_of_registration(spark, lake, raw, registration_files(spark), RUN)
    names = {(r.sensor_id, r.timestamp.month * 100 + r.timestamp.day): r.sensor_name for r in silver.collect()}
    assert names == {
        **{(1, 301): "x", (1, 304): "x", (1, 305): None, (1, 306): None, (1, 307): "x", (1, 330): "x"},
        **{(2, 301): "y", (2, 304): "y", (2, 305): "late", (2, 306): "late", (2, 307): "late", (2, 330): "late"},
    }


def pairs(spark, rows):
    return spark.createDataFrame(rows, "k long, v string, sensor_id int")


def test_a_stopped_upsert_leaves_every_old_row(spark, lake, monkeypatch):
    old = [(k, "old", k % 3) for k in range(9)] + [(9, "old", None)]
    partitioned_create(pairs(spark, old), lake.silver, "sensor_id")
    upsert(pairs(spark, [(0, "new", 0), (10, "new", None), (3, "moved", 1)]), lake.silver, ["k"], "sensor_id")
    stored = rows_of(spark.table(lake.silver))
    broken = pairs(spark, [(1, "lost", 1)]).withColumn("v", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        partitions.replace_partitions(broken, lake.silver, "sensor_id")
    assert rows_of(spark.table(lake.silver)) == stored
    spark.sql(f"DROP TABLE {lake.silver}")
    assert lake.silver in Lakehouse(lake.env, lake.root).attach(spark)
    assert rows_of(spark.table(lake.silver)) == stored and len(stored) == 11
    upsert(pairs(spark, [(1, "gone", 7), (4, "gone", 7), (7, "gone", 7), (3, "gone", 7)]), lake.silver, ["k"], "sensor_id")
    spark.sql(f"DROP TABLE {lake.silver}")
    lake.attach(spark)
    assert {r.sensor_id for r in spark.table(lake.silver).select("sensor_id").distinct().collect()} == {0, 2, 7, None}
    unused = replaced_folders(spark, lake.silver)
    assert unused and not any(f.startswith(u) for f in spark.table(lake.silver).inputFiles() for u in unused)


def test_an_empty_first_run_can_be_restarted(spark, lake):
    dimension = spark.createDataFrame([(1, "s", "t", "u")], "sensor_id long, sensor_name string, sensor_type string, unit string")
    landing = spark.createDataFrame([("a.json", RUN, '[{"timestamp":"2024-03-01 00:00:00","sensor_id":1,"value":2}]')], "file_name string, arrived_at timestamp, content string")
    assert layers.full_refresh(spark, lake, landing.limit(0), lambda: dimension, RUN).count() == 0
    for name in lake.layer_tables():
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    gold = layers.full_refresh(spark, Lakehouse(lake.env, lake.root), landing, lambda: dimension, RUN).collect()
    assert [(r.sensor_id, r.average_temperature) for r in gold] == [(1, 2.0)]


def test_upserts_read_only_touched_partitions(spark, lake):
    from sensorlake.operators.merge import touched_partitions
    from sensorlake.sources.tables import written_once

    partitioned_create(pairs(spark, [(k, "v", k) for k in range(20)]), lake.silver, "sensor_id")
    with written_once(pairs(spark, [(3, "w", 3)])) as source:
        rows = touched_partitions(spark.table(lake.silver), "sensor_id", source)
        assert "dynamicpruning" in rows._jdf.queryExecution().toString() and [r.k for r in rows.collect()] == [3]


def test_far_off_keys_do_not_crowd_the_files(spark, lake):
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # would put such small ranges into one file
    spark.conf.set(merging, "false")
    rows = spark.range(4000).selectExpr("id k", "'v' v", "1 sensor_id").union(spark.sql("select 1000000000000L, 'v', 1"))
    rows.repartition(8).write.partitionBy("sensor_id").saveAsTable(lake.silver)
    compact_and_cluster(spark, lake.silver, "sensor_id", "k", max_rows_per_file=1000)
    spark.conf.unset(merging)
    sizes = [spark.read.parquet(f).count() for f in spark.table(lake.silver).inputFiles()]
    assert sum(sizes) == 4001 and len(sizes) == 5 and max(sizes) < 1000
    assert scattered_partitions(spark, lake.silver, "sensor_id", 1000).isEmpty()
    crowded = scattered_partitions(spark, lake.silver, "sensor_id")
    compact_and_cluster(spark, lake.silver, "sensor_id", "k", partitions=crowded)
    assert len(spark.table(lake.silver).inputFiles()) == 1 and spark.table(lake.silver).count() == 4001
