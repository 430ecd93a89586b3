"""Small made-up cases for behaviour the stored tables do not exercise."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorlake.functions import local_day
from sensorlake.operators.enrich import stamp_ingestion_time
from sensorlake.operators.series import reading_gaps
from sensorlake.operators.summary import daily_summary
from sensorlake.plans import layers
from sensorlake.sources.tables import fresh_lakehouse, load_if_absent, load_overwrite, partitioned_create

UTC = dt.timezone.utc
SILVER = "sensor_id INT, timestamp TIMESTAMP, value FLOAT"


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def test_reading_gaps_across_buckets(spark):
    # Made-up readings: a 7 h silence, a 5 h 59 min silence, repeats, a null time.
    rows = [
        (1, ts(2024, 3, 1, 0, 0), 1.0),
        (1, ts(2024, 3, 1, 0, 0), 1.0),
        (1, ts(2024, 3, 1, 7, 0, 0, 500000), 2.0),
        (1, ts(2024, 3, 1, 12, 59, 0, 500000), 3.0),
        (1, None, 4.0),
        (2, ts(2024, 3, 1, 5, 59, 59), 1.0),
        (2, ts(2024, 3, 1, 6, 0, 1), 1.0),
        (2, ts(2024, 3, 2, 6, 0, 1), 1.0),
    ]
    out = reading_gaps(spark.createDataFrame(rows, SILVER), 21_600).collect()
    got = sorted((r.sensor_id, r.gap_start, r.gap_end, r.gap_seconds) for r in out)
    assert got == [
        (1, dt.datetime(2024, 3, 1, 0, 0), dt.datetime(2024, 3, 1, 7, 0, 0, 500000), 25200),
        (2, dt.datetime(2024, 3, 1, 6, 0, 1), dt.datetime(2024, 3, 2, 6, 0, 1), 86400),
    ]


def test_local_days_across_daylight_saving(spark):
    # Made-up readings around the spring change in Berlin (2024-03-31 02:00 local).
    rows = [
        (1, ts(2024, 3, 30, 22, 59), 1.0),  # 23:59 local on the 30th
        (1, ts(2024, 3, 30, 23, 0), 2.0),  # 00:00 local on the 31st
        (1, ts(2024, 3, 31, 21, 59), 3.0),  # 23:59 local on the 31st (a 23 h day)
        (1, ts(2024, 3, 31, 22, 0), 4.0),  # 00:00 local on 1 April
    ]
    df = spark.createDataFrame(rows, SILVER)
    out = daily_summary(df, bucket=lambda c: local_day(c, "Europe/Berlin")).collect()
    days = sorted((r.date, r.average_temperature) for r in out)
    assert [d for d, _ in days] == [
        dt.datetime(2024, 3, 29, 23, 0),
        dt.datetime(2024, 3, 30, 23, 0),
        dt.datetime(2024, 3, 31, 22, 0),
    ]
    assert [a for _, a in days] == [1.0, 2.5, 4.0]


def test_stamp_is_one_instant(spark):
    df = spark.range(1000).withColumn("v", F.col("id"))
    before = dt.datetime.now(UTC).replace(tzinfo=None)
    stamped = stamp_ingestion_time(df)
    after = dt.datetime.now(UTC).replace(tzinfo=None)
    values = [r[0] for r in stamped.select("ingestion_time").distinct().collect()]
    assert len(values) == 1 and before <= values[0] <= after
    fixed = stamp_ingestion_time(df, ts(2024, 1, 1)).select("ingestion_time").distinct().collect()
    assert [r[0] for r in fixed] == [dt.datetime(2024, 1, 1)]


def test_table_jobs_laws(spark):
    lake = fresh_lakehouse(spark, "small")
    # Made-up dimension rows, one of them repeated.
    dim = spark.createDataFrame(
        [(1, " a ", "temperature", "°C"), (1, " a ", "temperature", "°C"), (2, None, None, None)],
        "sensor_id BIGINT, sensor_name STRING, sensor_type STRING, unit STRING",
    )
    first = layers.dimension_setup(spark, lake, lambda: dim)
    assert first.count() == 3

    def must_not_open():
        raise AssertionError("source opened")

    again = layers.dimension_setup(spark, lake, must_not_open)
    assert again.count() == 3
    assert load_if_absent(spark, lake.sensor_config, must_not_open).count() == 3

    name = lake.table("bronze", "replaced")
    load_overwrite(spark.range(5).toDF("x"), name)
    assert sorted(r.x for r in load_overwrite(spark.range(3).toDF("x"), name).collect()) == [0, 1, 2]

    part = lake.table("silver", "p")
    partitioned_create(dim, part, "sensor_id")
    with pytest.raises(ValueError):
        partitioned_create(dim, part, "sensor_id")


def test_attach_registers_tables_left_on_storage(spark):
    lake = fresh_lakehouse(spark, "attach")
    silver_path = f"{lake.root}/{lake.namespace('silver')}.db/sensor_data"
    # Made-up silver rows written straight to the table's folder, as a
    # previous application would have left them.
    rows = spark.createDataFrame(
        [(1, ts(2024, 3, 1), 1.5), (2, ts(2024, 3, 1), 2.5), (2, ts(2024, 3, 2), 3.5)], SILVER
    )
    rows.write.partitionBy("sensor_id").parquet(silver_path)
    attached = lake.attach(spark)
    assert attached == [lake.silver]
    table = spark.table(lake.silver)
    assert sorted((r.sensor_id, r.value) for r in table.collect()) == [(1, 1.5), (2, 2.5), (2, 3.5)]
    assert spark.sql(f"SHOW PARTITIONS {lake.silver}").count() == 2
    assert lake.attach(spark) == []
