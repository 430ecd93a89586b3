"""Generated readings and dimension rows."""

import datetime as dt

from pyspark.sql import functions as F

from sensorlake.operators.summary import registered_daily_summary
from sensorlake.operators.validate import validate_readings
from sensorlake.sources.generate import readings, sensor_config

START = dt.datetime(2024, 3, 23, 18, 5, 40, tzinfo=dt.timezone.utc)


def test_grid_shape_and_values(spark):
    df = readings(spark, sensors=3, start=START, steps=8, every_minutes=15, seed=7)
    rows = df.collect()
    assert len(rows) == 24
    assert {r.sensor_id for r in rows} == {1001, 1002, 1003}
    assert min(r.timestamp for r in rows) == "2024-03-23 18:05:40"
    assert max(r.timestamp for r in rows) == "2024-03-23 19:50:40"
    assert all(20.0 <= r.value <= 30.0 and round(r.value, 2) == r.value for r in rows)


def test_independent_of_partitioning_and_zone(spark):
    a = readings(spark, sensors=5, start=START, steps=50, seed=1)
    b = readings(spark, sensors=5, start=START, steps=50, seed=1).repartition(7)
    assert a.exceptAll(b).count() == 0
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        c = readings(spark, sensors=5, start=START, steps=50, seed=1).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert sorted(map(tuple, c)) == sorted(map(tuple, a.collect()))


def test_generated_data_flows_through_the_daily_summary(spark):
    raw = readings(spark, sensors=3, start=START, steps=8, seed=3).select(
        F.lit("generated.json").alias("file_name"),
        F.lit(START).cast("timestamp").alias("arrived_at"),
        "timestamp",
        F.col("sensor_id").cast("string").alias("sensor_id"),
        F.col("value").cast("string").alias("value"),
    )
    out = registered_daily_summary(validate_readings(raw), sensor_config(spark, 3)).collect()
    assert len(out) == 3 and {r.sensor_id for r in out} == {1001, 1002, 1003}
