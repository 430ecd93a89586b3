"""Laws linking the incremental, backfill and streaming jobs to their batch counterparts."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sensorlake.plans import layers
from sensorlake.plans import queries as q
from sensorlake.sources.tables import fresh_lakehouse

UTC = dt.timezone.utc
RUN = dt.datetime(2024, 5, 1, tzinfo=UTC)
KEYED = ["sensor_id", "timestamp", "value", "sensor_name", "sensor_type", "unit"]


@pytest.fixture(scope="module")
def d(data_root):
    return os.path.join(data_root, "sf0.001")


def _rows(df, cols):
    return Counter(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.select(*cols).collect())


def _staged_silver(spark, d):
    lake = fresh_lakehouse(spark, "laws")
    lake.create_layers(spark)
    q._stage(q.read_input(spark, d, "measurements"), lake.silver, "sensor_id")
    return lake


def test_incremental_upsert_from_the_start_equals_refresh(spark, d):
    raw, dim = q.read_input(spark, d, "raw_readings"), q.read_input(spark, d, "sensor_config")
    full = layers.silver_refresh(spark, _staged_silver(spark, d), raw, dim, RUN)
    lake = _staged_silver(spark, d)
    early = dt.datetime(2000, 1, 1, tzinfo=UTC)
    incremental = layers.silver_incremental_upsert(spark, lake, raw, dim, early, RUN)
    assert _rows(incremental, KEYED + ["ingestion_time"]) == _rows(full, KEYED + ["ingestion_time"])
    assert layers.last_high_water(spark, lake) is not None


def test_backfill_leaves_other_days(spark, d):
    lake = fresh_lakehouse(spark, "laws")
    lake.create_layers(spark)
    gold = q.read_input(spark, d, "daily_sensor_summary")
    q._stage(gold, lake.gold, "date")
    first, last = dt.datetime(2024, 3, 1, tzinfo=UTC), dt.datetime(2024, 3, 3, tzinfo=UTC)
    out = layers.gold_backfill_range(spark, lake, q.read_input(spark, d, "measurements"), first, last)
    cols = ["sensor_id", "date", "average_temperature", "max_temperature", "min_temperature"]
    outside = (F.col("date") < F.lit(first)) | (F.col("date") > F.lit(last)) | F.col("date").isNull()
    assert _rows(out.where(outside), cols) == _rows(gold.where(outside), cols)
