"""Closest peers against correlations computed pair by pair."""

import datetime as dt

import numpy as np
import pandas as pd

from sensorlake.operators import peers
from sensorlake.operators.pairs import block_pairs

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
READINGS = "sensor_id int, timestamp timestamp, value float"


def made_up_readings():
    """Fourteen sensors with gaps: copies of each other, a constant one, fault codes, a short one, odd rows."""
    rng = np.random.default_rng(4)
    base = rng.normal(size=(3, 80)).cumsum(axis=1)
    rows = []
    for sensor in range(14):
        values = base[sensor % 3] * (1 + sensor) + 50 + rng.normal(size=80) * (0 if sensor < 6 else 0.5)
        if sensor == 7:
            values[:] = 5
        if sensor == 8:
            values[3] = 1e30
        hours = np.flatnonzero(rng.random(80) < 0.8)[: 10 if sensor == 9 else None]
        for hour in hours:
            rows += [(sensor, START + dt.timedelta(hours=int(hour), minutes=m), float(values[hour] + m)) for m in (0, 30)]
    return rows + [(1, None, 3.0), (2, START, float("nan")), (3, START, float("inf"))]


def expected(rows, min_hours=24):
    frame = pd.DataFrame(rows, columns=["s", "t", "v"])
    frame["v"] = frame["v"].astype("float32").astype("float64")
    frame = frame[frame["t"].notna() & np.isfinite(frame["v"])]
    hourly = frame.groupby([pd.to_datetime(frame["t"], utc=True).dt.floor("h"), "s"])["v"].mean().unstack()
    found = {}
    for a in hourly:
        options = []
        for b in hourly:
            both = hourly[[a, b]].dropna() if a != b else hourly.iloc[:0]
            if len(both) >= min_hours and (both.max() - both.min() > 1e-6).all():
                x, y = (both[c].to_numpy() for c in (a, b))
                options.append((np.corrcoef(x / np.ptp(x), y / np.ptp(y))[0, 1], b, len(both)))
        if options:
            best = max(options)[0]
            found[a] = min((b, n) for r, b, n in options if r >= best - 1e-9) + (best,)
    return found


def test_closest_peers_equal_all_pairs(spark, monkeypatch):
    rows = made_up_readings()
    silver = spark.createDataFrame(rows, READINGS)
    want = expected(rows)
    assert 7 not in want and 9 not in want and len(want) == 12
    for size, hours in ((256, 4096), (4, 16)):
        monkeypatch.setattr(peers, "BLOCK_SENSORS", size)
        monkeypatch.setattr(peers, "HOURS_AT_ONCE", hours)
        got = {r.sensor_id: r for r in peers.closest_peer_sensor(silver.union(silver)).collect()}
        assert got.keys() == want.keys()
        for sensor, (peer, n, r) in want.items():
            assert (got[sensor].peer_id, got[sensor].hours) == (peer, n)
            assert abs(got[sensor].correlation - r) < 1e-9


def test_no_readings_have_no_peers(spark):
    assert peers.closest_peer_sensor(spark.createDataFrame([], READINGS)).count() == 0


def test_pairs_of_blocks_copy_no_block(spark):
    blocks = spark.range(9).selectExpr("id as block", "array(id) as records")
    pairs = block_pairs(blocks, 9)
    assert sorted((r.low, r.high, *r.left, *r.right) for r in pairs.collect()) == [(a, b, a, b) for a in range(9) for b in range(a, 9)]
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Generate" not in plan
