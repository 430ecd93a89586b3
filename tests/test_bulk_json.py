"""One JSON array read in many parts, and landing files that other parsers trip over."""

import datetime as dt
import json
import random

import pytest

from sensorlake.plans import layers
from sensorlake.sources.tables import fresh_lakehouse

FIELDS = ("a", "b")


@pytest.fixture
def small_splits(spark):
    keys = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "0"}
    for key, value in keys.items():
        spark.conf.set(key, value)
    yield
    for key in keys:
        spark.conf.unset(key)


def test_invalid_export_creates_no_table(spark, tmp_path):
    lake = fresh_lakehouse(spark, "bulk")
    lake.create_layers(spark)
    row = {"file_name": "f }", "arrived_at": "2024-03-01 02:03:04.000005", "timestamp": "soon", "sensor_id": None, "value": " 1\u0001"}
    path = tmp_path / "export.json"
    path.write_text(json.dumps([row] * 3)[:-1])
    with pytest.raises(Exception, match="not one valid JSON array"):
        layers.bulk_export_load(spark, lake, str(path))
    assert not spark.catalog.tableExists(lake.bronze)
    path.write_text(json.dumps([row] * 3))
    assert layers.bulk_export_load(spark, lake, str(path)).where("arrived_at = timestamp'2024-03-01 02:03:04.000005Z'").drop("arrived_at").collect() == [
        ("f }", "soon", None, " 1\u0001")
    ] * 3
