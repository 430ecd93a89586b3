"""Withdrawing faulty files, and the continuous refresh from landing files to gold."""

import datetime as dt
import json
import random

import pytest

from sensorlake.operators.summary import GOLD_COLUMNS, daily_summary
from sensorlake.plans import layers
from sensorlake.sources.tables import fresh_lakehouse

UTC = dt.timezone.utc
RUN = dt.datetime(2024, 5, 1, tzinfo=UTC)
FILES = "file_name string, arrived_at timestamp, content string"


def made_up_files(spark, seed, days, per_day=3):
    """Landing files with few sensors and times, so that later files replace many readings."""
    rng = random.Random(seed)
    rows = []
    for day in days:
        for k in range(per_day):
            objects = [
                {"timestamp": f"2024-03-0{rng.randint(1, 4)} 0{rng.randint(0, 2)}:00:00", "sensor_id": rng.randint(1, 6), "value": rng.randint(0, 99)}
                for _ in range(6)
            ]
            rows.append((f"{day} {k}.json", dt.datetime(2024, 4, day, k, tzinfo=UTC), json.dumps(objects)))
    return spark.createDataFrame(rows, FILES)


def new_lake(spark):
    """A lakehouse in which five of the six sensors are registered."""
    lake = fresh_lakehouse(spark, "withdraw")
    lake.create_layers(spark)
    sensors = spark.createDataFrame([(k, f"s{k}", "CO2", "ppm") for k in range(1, 6)], "sensor_id long, sensor_name string, sensor_type string, unit string")
    layers.dimension_setup(spark, lake, lambda: sensors)
    return lake


def rows_of(df):
    return sorted(map(repr, df.collect()))


def loaded(spark, lake, files):
    return layers.full_refresh(spark, lake, files, lambda: None, RUN)


@pytest.mark.parametrize("stopped_at", ["_resummarise_days", "replace_partitions"])
def test_withdrawn_files_leave_no_trace(spark, monkeypatch, stopped_at):
    good, faulty = made_up_files(spark, 1, [1, 3]), made_up_files(spark, 2, [2, 4])
    lake, clean = new_lake(spark), new_lake(spark)
    loaded(spark, lake, good.union(faulty))
    loaded(spark, clean, good)
    for day in (2, 4):
        span = dt.datetime(2024, 4, day, tzinfo=UTC), dt.datetime(2024, 4, day + 1, tzinfo=UTC)
        if day == 2:
            step = getattr(layers, stopped_at)
            monkeypatch.setattr(layers, stopped_at, lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                layers.withdraw_files(spark, lake, *span, RUN)
            monkeypatch.setattr(layers, stopped_at, step)
        layers.withdraw_files(spark, lake, *span, RUN)
    for table in ("bronze", "silver", "gold"):
        assert rows_of(spark.table(getattr(lake, table))) == rows_of(spark.table(getattr(clean, table)))
    before = rows_of(spark.table(lake.gold).select(*GOLD_COLUMNS))
    assert rows_of(layers.withdraw_files(spark, lake, *span, RUN)) == before
    layers.bronze_append_new_files(spark, lake, faulty)
    assert rows_of(spark.table(lake.bronze)) == rows_of(spark.table(clean.bronze))
