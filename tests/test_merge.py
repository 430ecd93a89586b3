"""Merge and upsert semantics on small tables keyed by k and partitioned by p."""

import uuid
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from sensorlake.operators.merge import merge_rows, upsert
from sensorlake.sources.tables import fresh_lakehouse

SCHEMA = "k INT, v STRING, p INT"


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def frame(spark, data):
    return spark.createDataFrame(data, SCHEMA)


CASES = [
    ("keep_update_insert", [(1, "a", 1), (2, "b", 1)], [(2, "x", 1), (3, "y", 2)], [(1, "a", 1), (2, "x", 1), (3, "y", 2)]),
    ("empty_source", [(1, "a", 1)], [], [(1, "a", 1)]),
    ("null_overwrites", [(1, "a", 1)], [(1, None, 1)], [(1, None, 1)]),
    ("null_key", [(None, "a", 1)], [(None, "a", 1)], [(None, "a", 1), (None, "a", 1)]),
    ("duplicate_target", [(1, "a", 1), (1, "b", 1)], [(1, "x", 1)], [(1, "x", 1), (1, "x", 1)]),
    ("duplicate_source_unmatched", [(1, "a", 1)], [(2, "x", 1), (2, "y", 1)], [(1, "a", 1), (2, "x", 1), (2, "y", 1)]),
    ("row_leaves_partition", [(1, "a", 1), (2, "b", 2)], [(1, "x", 2)], [(1, "x", 2), (2, "b", 2)]),
    ("null_partition", [(1, "a", None), (2, "b", None)], [(2, "x", None)], [(1, "a", None), (2, "x", None)]),
    ("null_partition_empties", [(1, "a", None)], [(1, "x", 2)], [(1, "x", 2)]),
]


@pytest.mark.parametrize("name,target,source,expected", CASES, ids=[c[0] for c in CASES])
def test_merge_rows(spark, name, target, source, expected):
    out = merge_rows(frame(spark, target), frame(spark, source), ["k"])
    assert rows(out) == Counter(expected)


def test_merge_rows_ambiguous_raises(spark):
    out = merge_rows(frame(spark, [(1, "a", 1)]), frame(spark, [(1, "x", 1), (1, "y", 1)]), ["k"])
    with pytest.raises(PySparkException, match="ambiguous merge"):
        out.collect()


def test_merge_rows_requires_target_columns(spark):
    with pytest.raises(ValueError):
        merge_rows(frame(spark, [(1, "a", 1)]), spark.createDataFrame([(1, 1)], "k INT, p INT"), ["k"])


def test_merge_rows_ignores_extra_source_columns(spark):
    src = spark.createDataFrame([(1, "x", 1, 9)], "k INT, v STRING, p INT, extra INT")
    out = merge_rows(frame(spark, [(1, "a", 1)]), src, ["k"])
    assert out.columns == ["k", "v", "p"]
    assert rows(out) == Counter([(1, "x", 1)])


def _table(spark, data):
    lake = fresh_lakehouse(spark, "merge")
    lake.create_layers(spark)
    name = lake.table("silver", f"t_{uuid.uuid4().hex[:6]}")
    if data is not None:
        upsert(frame(spark, data), name, ["k"], "p")
    return name


def test_upsert_creates_table(spark):
    name = _table(spark, None)
    out = upsert(frame(spark, [(1, "a", 1)]), name, ["k"], "p")
    assert rows(out) == Counter([(1, "a", 1)])


@pytest.mark.parametrize("name,target,source,expected", CASES, ids=[c[0] for c in CASES])
def test_upsert_cases(spark, name, target, source, expected):
    table = _table(spark, target)
    out = upsert(frame(spark, source), table, ["k"], "p")
    assert rows(out) == Counter(expected)


def test_upsert_ambiguous_leaves_table(spark):
    table = _table(spark, [(1, "a", 1), (5, "e", 2)])
    with pytest.raises(PySparkException, match="ambiguous merge"):
        upsert(frame(spark, [(1, "x", 1), (1, "y", 1)]), table, ["k"], "p")
    assert rows(spark.table(table)) == Counter([(1, "a", 1), (5, "e", 2)])


def test_upsert_keeps_untouched_partition_files(spark):
    table = _table(spark, [(1, "a", 1), (2, "b", 2)])
    before = {f for f in spark.table(table).inputFiles() if "p=2" in f}
    upsert(frame(spark, [(1, "x", 1)]), table, ["k"], "p")
    after = {f for f in spark.table(table).inputFiles() if "p=2" in f}
    assert before == after and before


def test_upsert_on_partition_key(spark):
    """When the partition column is part of the key only the source's partitions change."""
    lake = fresh_lakehouse(spark, "merge")
    lake.create_layers(spark)
    name = lake.table("gold", "g")
    upsert(frame(spark, [(1, "a", 1), (2, "b", 2), (None, "n", None)]), name, ["k", "p"], "p")
    out = upsert(frame(spark, [(1, "x", 1), (3, "c", 1), (None, "m", None)]), name, ["k", "p"], "p")
    assert rows(out) == Counter([(1, "x", 1), (3, "c", 1), (2, "b", 2), (None, "n", None), (None, "m", None)])


@pytest.mark.parametrize("name,target,source,expected", CASES, ids=[c[0] for c in CASES])
def test_merge_on_predicate_equals_key_merge(spark, name, target, source, expected):
    out = merge_rows(frame(spark, target), frame(spark, source), "target.k = source.k")
    assert rows(out) == Counter(expected)


def test_merge_on_theta_predicate(spark):
    target = frame(spark, [(1, "a", 1), (2, "b", 1), (5, "e", 2)])
    source = frame(spark, [(1, None, 1), (2, "x", 1), (9, "z", 3)])
    out = merge_rows(target, source, "target.k = source.k AND source.v IS NOT NULL")
    assert rows(out) == Counter([(1, "a", 1), (2, "x", 1), (5, "e", 2), (1, None, 1), (9, "z", 3)])


def test_merge_on_predicate_ambiguous_raises(spark):
    out = merge_rows(frame(spark, [(1, "a", 1)]), frame(spark, [(1, "x", 1), (2, "y", 1)]), "target.k <= source.k")
    with pytest.raises(PySparkException, match="ambiguous merge"):
        out.collect()


def test_upsert_on_predicate(spark):
    table = _table(spark, [(1, "a", 1), (2, "b", 2)])
    out = upsert(frame(spark, [(1, "x", 2)]), table, "target.k = source.k", "p")
    assert rows(out) == Counter([(1, "x", 2), (2, "b", 2)])


def test_upsert_drops_emptied_timestamp_partition(spark):
    import datetime as dt

    lake = fresh_lakehouse(spark, "merge")
    lake.create_layers(spark)
    name = lake.table("gold", f"t_{uuid.uuid4().hex[:6]}")
    schema = "k INT, v STRING, d TIMESTAMP"
    day1, day2 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc)
    upsert(spark.createDataFrame([(1, "a", day1), (2, "b", day2)], schema), name, ["k"], "d")
    out = upsert(spark.createDataFrame([(1, "x", day2)], schema), name, ["k"], "d")
    assert sorted((r.k, r.v) for r in out.collect()) == [(1, "x"), (2, "b")]
    assert spark.table(name).select("d").distinct().count() == 1
    assert spark.sql(f"SHOW PARTITIONS {name}").count() == 1
