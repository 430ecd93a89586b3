"""Text parsing rules and landing-file parsing on small hand-made inputs."""

import datetime as dt
import os

from pyspark.sql import functions as F

from sensorlake.operators.validate import conform_types, valid_timed_readings, validate_readings
from sensorlake.plans import queries as q
from sensorlake.sources.landing import landing_rejects, parse_landing

UTC = dt.timezone.utc


def test_dirty_readings_follow_validation_rules(spark):
    # Made-up raw readings covering each rule of the validation grammar.
    rows = [
        ("2024-05-01 10:00:00", "1", "21.5"),
        ("2024-05-01 10:15:00", None, "22"),
        ("2024-05-01 10:30:00", "1", "n/a"),
        ("soon", "1", "23"),
        ("2024-05-01 10:45:00", "1.9", "24"),
        ("2024-05-01 11:00:00", "3000000000", "25"),
        ("2024-05-01 11:15:00", "  2  ", "NaN"),
        ("2024-05-02", "9", "26"),
        ("2024-02-30 00:00:00", "007", "1e2"),
        ("2024-05-01T11:30:00.123456", "-4", "-Infinity"),
        ("2024-05-01 24:00:00", "+5", "36,6"),
        (" 2024-05-01 12:00:00.5\t", "6", " 7."),
    ]
    raw = spark.createDataFrame(rows, "timestamp string, sensor_id string, value string")
    out = conform_types(raw).collect()
    got = [(r.timestamp, r.sensor_id, r.value) for r in out]
    ts = dt.datetime  # collect() gives naive UTC times under a UTC session
    assert got[0] == (ts(2024, 5, 1, 10, 0), 1, 21.5)
    assert got[1][1] is None
    assert got[2][2] is None
    assert got[3][0] is None and got[3][1] == 1
    assert got[4][1] is None
    assert got[5][1] is None
    assert got[6][1] == 2 and got[6][2] != got[6][2]
    assert got[7][0] == ts(2024, 5, 2) and got[7][1] == 9
    assert got[8] == (None, 7, 100.0)
    assert got[9] == (ts(2024, 5, 1, 11, 30, 0, 123456), -4, float("-inf"))
    assert got[10] == (None, 5, None)
    assert got[11] == (ts(2024, 5, 1, 12, 0, 0, 500000), 6, 7.0)
    kept = validate_readings(raw).count()
    assert kept == 7


def test_parsing_ignores_session_time_zone(spark):
    raw = spark.createDataFrame([("2024-03-31 01:30:00", "1", "1")], "timestamp string, sensor_id string, value string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        micros = conform_types(raw).select(F.unix_micros("timestamp")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert micros == int(dt.datetime(2024, 3, 31, 1, 30, tzinfo=UTC).timestamp()) * 1_000_000


def _files(spark, items):
    arrived = dt.datetime(2024, 3, 1, tzinfo=UTC)
    return spark.createDataFrame([(n, arrived, c) for n, c in items], "file_name string, arrived_at timestamp, content string")


# Made-up landing files: each exercises one shape the parser must handle.
LANDING = [
    ("landing/a b/sample 2024-03-01 10:00:00.1.json", '[\n  {"timestamp": "2024-03-01 09:00:00", "sensor_id": 1001, "value": 24.0},\n  {"timestamp": "2024-03-01 09:15:00", "sensor_id": "12", "value": "22.5", "battery_pct": 80}\n]'),
    ("landing/empty.json", "[]"),
    ("landing/truncated.json", '[{"timestamp": "2024-03-01 09:00:00", "sensor_id": 1, "value": 1.5},'),
    ("landing/object.json", '{"timestamp": "2024-03-01 09:00:00", "sensor_id": 1, "value": 1.5}'),
    ("landing/trailing.json", '[{"timestamp": "2024-03-01 09:00:00", "sensor_id": 1, "value": 1.5}] x'),
    ("landing/mixed.json", '[{"timestamp": "2024-03-01 09:00:00", "sensor_id": 1, "value": 1.5}, 5]'),
    ("landing/lines.jsonl", '{"timestamp": "2024-03-01 09:00:00", "sensor_id": 7, "value": 3}\n\n{"sensor_id": 8}\nnot json\n{"timestamp": null, "sensor_id": 9, "value": -999}\r\n'),
]


def test_parse_landing_keeps_texts(spark):
    out = sorted(
        (tuple(r) for r in parse_landing(_files(spark, LANDING)).select("file_name", "timestamp", "sensor_id", "value").collect()),
        key=str,
    )
    assert out == sorted(
        [
            (LANDING[0][0], "2024-03-01 09:00:00", "1001", "24.0"),
            (LANDING[0][0], "2024-03-01 09:15:00", "12", "22.5"),
            ("landing/lines.jsonl", "2024-03-01 09:00:00", "7", "3"),
            ("landing/lines.jsonl", None, "8", None),
            ("landing/lines.jsonl", None, "9", "-999"),
        ],
        key=str,
    )
    rejects = {(r.file_name, r.line) for r in landing_rejects(_files(spark, LANDING)).collect()}
    assert rejects == {
        ("landing/truncated.json", None),
        ("landing/object.json", None),
        ("landing/trailing.json", None),
        ("landing/mixed.json", None),
        ("landing/lines.jsonl", 4),
    }


def test_landing_round_trip_matches_bronze(spark, data_root):
    """Landing files already loaded into bronze parse to exactly their bronze rows."""
    d = os.path.join(data_root, "sf0.001")
    landing = q.read_input(spark, d, "landing_files")
    raw = q.read_input(spark, d, "raw_readings")
    overlap = landing.join(raw.select("file_name").distinct(), "file_name", "left_semi")
    assert overlap.count() > 0
    parsed = parse_landing(overlap).select("file_name", "timestamp", "sensor_id", "value")
    stored = raw.join(overlap.select("file_name"), "file_name", "left_semi").select(
        "file_name", "timestamp", "sensor_id", "value"
    )
    assert parsed.exceptAll(stored).count() == 0
    assert stored.exceptAll(parsed).count() == 0


def test_filters_read_parsed_values_instead_of_parsing_again(spark):
    raw = spark.range(3).selectExpr("'2024-05-01 10:00:00' timestamp", "cast(id as string) sensor_id", "cast(id as string) value")
    plan = valid_timed_readings(raw)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("RLIKE" in line for line in filters)
    assert valid_timed_readings(raw).count() == 3


def test_plain_texts_and_others_mean_the_same(spark):
    rows = [("2024-05-01 10:00:00", "12", "-1.5"), (" 2024-05-01 10:00:00\n", "+012\n", "-1.50e0 "), ("2024-05-01 10:00:00\n", "12\n", "-1.5\n")]
    parsed = conform_types(spark.createDataFrame(rows, "timestamp string, sensor_id string, value string"))
    assert parsed.distinct().count() == 1 and parsed.where("timestamp is null or sensor_id is null or value is null").isEmpty()
