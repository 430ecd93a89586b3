"""Physical plans: no Python in the hot path, pruned scans, broadcast dimension joins."""

import contextlib
import io
import os

import pytest

from sensorlake.plans import queries as q


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def d(data_root):
    return os.path.join(data_root, "sf0.001")


def test_daily_summary_reads_only_needed_columns(spark, d):
    text = plan_text(q.daily_summary_query(spark, d))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    raw_scan = [s for s in schemas if "value:string" in s]
    assert raw_scan and all("file_name" not in s for s in raw_scan)


def test_dimension_join_is_broadcast(spark, d):
    text = plan_text(q.enrich_join_query(spark, d))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
