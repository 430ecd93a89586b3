"""merge_rows agrees with a plain Python model on random small inputs."""

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from sensorlake.operators.merge import merge_rows

SCHEMA = "k INT, v STRING, p INT"
row = st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.sampled_from(["a", "b", None]), st.integers(0, 2))


def model(target, source):
    """Matched target rows take the source row; unmatched source rows are added; None if ambiguous."""
    by_key = Counter(s[0] for s in source if s[0] is not None)
    out = []
    for t in target:
        if t[0] is not None and by_key[t[0]] > 1:
            return None
        match = [s for s in source if t[0] is not None and s[0] == t[0]]
        out.append(match[0] if match else t)
    target_keys = {t[0] for t in target if t[0] is not None}
    out += [s for s in source if s[0] is None or s[0] not in target_keys]
    return Counter(out)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=st.lists(row, max_size=6), source=st.lists(row, max_size=6))
def test_merge_rows_matches_model(spark, target, source):
    expected = model(target, source)
    out = merge_rows(spark.createDataFrame(target, SCHEMA), spark.createDataFrame(source, SCHEMA), ["k"])
    if expected is None:
        with pytest.raises(PySparkException, match="ambiguous merge"):
            out.collect()
    else:
        assert Counter(tuple(r) for r in out.collect()) == expected


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, max_size=6, unique_by=lambda r: r[0]))
def test_merge_is_idempotent_for_unique_keys(spark, rows):
    rows = [r for r in rows if r[0] is not None]
    df = spark.createDataFrame(rows, SCHEMA)
    once = merge_rows(df, df, ["k"])
    twice = merge_rows(once, df, ["k"])
    assert Counter(tuple(r) for r in twice.collect()) == Counter(rows)
