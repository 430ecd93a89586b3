"""Analytic queries checked against brute-force pandas / numpy versions."""

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest

from sensorlake.operators.models import TREND_EPOCH, value_forecast
from sensorlake.plans import queries as q

os.environ["TZ"] = "UTC"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def silver_pd(spark, data_dir):
    pdf = q.read_input(spark, data_dir, "measurements").toPandas()
    pdf["timestamp"] = pd.to_datetime(pdf["timestamp"])
    return pdf


def _finite_timed(pdf):
    v = pdf["value"].astype("float64")
    return pdf[pdf["timestamp"].notna() & np.isfinite(v)].assign(v=v)


def _by_key(df, key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_sigma_clipped_daily_mean(spark, data_dir, silver_pd):
    rows = _finite_timed(silver_pd).assign(date=lambda d: d["timestamp"].dt.floor("D"))
    got = _by_key(q.sigma_clipped_daily_mean_query(spark, data_dir), ["sensor_id", "date"])
    assert len(got) == rows.groupby(["sensor_id", "date"]).ngroups
    for (sid, day), g in rows.groupby(["sensor_id", "date"]):
        vals = g["v"].to_numpy()
        passes = 0
        while True:
            mean, std = vals.mean(), vals.std()
            keep = np.abs(vals - mean) <= 3 * std
            if keep.all():
                break
            vals = vals[keep]
            passes += 1
        r = got[(sid, day.to_pydatetime())]
        assert math.isclose(r.clipped_mean, vals.mean(), rel_tol=1e-9)
        assert (r.kept, r.removed, r.passes) == (len(vals), len(g) - len(vals), passes)


def _lower_median(values):
    s = np.sort(values)
    return s[(len(s) - 1) // 2]


def test_seasonal_baseline_anomalies(spark, data_dir, silver_pd):
    rows = _finite_timed(silver_pd).assign(h=lambda d: d["timestamp"].dt.hour)
    expected = []
    for (sid, h), g in rows.groupby(["sensor_id", "h"]):
        vals = g["value"].to_numpy(dtype="float32").astype("float64")
        base = _lower_median(vals)
        mad = _lower_median(np.abs(vals - base))
        if mad > 0:
            flagged = g[np.abs(vals - base) > 5 * mad]
            expected += [(sid, t.to_pydatetime()) for t in flagged["timestamp"]]
    got = [(r.sensor_id, r.timestamp) for r in q.seasonal_baseline_anomalies_query(spark, data_dir).collect()]
    assert sorted(got) == sorted(expected)


def test_gap_filled_series(spark, data_dir, silver_pd):
    rows = _finite_timed(silver_pd).assign(slot=lambda d: d["timestamp"].dt.floor("15min"))
    got = q.gap_filled_series_query(spark, data_dir).toPandas()
    for sid, g in rows.groupby("sensor_id"):
        means = g.groupby("slot")["v"].mean()
        grid = pd.date_range(means.index.min(), means.index.max(), freq="15min")
        filled = means.reindex(grid).ffill()
        mine = got[got.sensor_id == sid].set_index("slot_start").sort_index()
        assert len(mine) == len(grid)
        assert np.allclose(mine["value"].to_numpy(), filled.to_numpy(), rtol=1e-9)
        assert (mine["filled"].to_numpy() == ~grid.isin(means.index)).all()


def test_value_outliers_zscore(spark, data_dir, silver_pd):
    rows = _finite_timed(silver_pd)
    expected = []
    for sid, g in rows.groupby("sensor_id"):
        mean, std = g["v"].mean(), g["v"].std(ddof=0)
        if std > 0:
            expected += [(sid, t.to_pydatetime()) for t in g[np.abs(g["v"] - mean) > 4 * std]["timestamp"]]
    got = [(r.sensor_id, r.timestamp) for r in q.value_outliers_zscore_query(spark, data_dir).collect()]
    assert sorted(got) == sorted(expected)


def test_approx_daily_percentiles_rank_bounds(spark, data_dir, silver_pd):
    rows = _finite_timed(silver_pd).assign(date=lambda d: d["timestamp"].dt.floor("D"))
    got = _by_key(q.approx_daily_percentiles_query(spark, data_dir), ["sensor_id", "date"])
    for (sid, day), g in rows.groupby(["sensor_id", "date"]):
        vals = np.sort(g["value"].to_numpy(dtype="float32"))
        n = len(vals)
        r = got[(sid, day.to_pydatetime())]
        assert r.readings == n
        for qq, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(qq * n)
            slack = math.ceil(0.01 * n)
            positions = np.nonzero(vals == np.float32(v))[0] + 1
            assert any(abs(p - target) <= slack for p in positions)


def test_sensor_profile_clustering(spark, data_dir, silver_pd):
    rows = _finite_timed(silver_pd).assign(h=lambda d: d["timestamp"].dt.hour)
    means = rows.groupby(["sensor_id", "h"])["v"].mean().unstack()
    means = means[means.notna().all(axis=1)]
    prof = means.sub(means.mean(axis=1), axis=0).div(means.std(axis=1, ddof=0), axis=0)
    prof = prof[means.std(axis=1, ddof=0) > 0].sort_index()
    got = {r.sensor_id: (r.cluster, r.distance) for r in q.sensor_profile_clustering_query(spark, data_dir).collect()}
    if prof.empty:
        assert got == {}
        return
    x = prof.to_numpy()
    centres = x[:4].copy()
    previous = None
    for _ in range(50):
        d = np.sqrt(((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2))
        assign = d.argmin(axis=1)
        if previous is not None and (assign == previous).all():
            break
        for k in range(len(centres)):
            if (assign == k).any():
                centres[k] = x[assign == k].mean(axis=0)
        previous = assign
    for sid, a, dist in zip(prof.index, assign, d[np.arange(len(x)), assign]):
        assert got[sid][0] == a
        assert math.isclose(got[sid][1], dist, rel_tol=1e-6, abs_tol=1e-9)


def test_corrected_readings(spark, data_dir):
    from sensorlake.operators.validate import valid_timed_readings

    valid = valid_timed_readings(q.read_input(spark, data_dir, "raw_readings")).toPandas()
    got = _by_key(q.corrected_readings_query(spark, data_dir), ["sensor_id", "timestamp"])
    count = 0
    for (sid, ts), g in valid.groupby(["sensor_id", "timestamp"]):
        vals = g["value"].astype("float64")
        if vals.nunique(dropna=False) < 2:
            continue
        count += 1
        r = got[(sid, ts.to_pydatetime())]
        order = g.assign(k=vals.fillna(np.inf)).sort_values(["arrived_at", "k"])
        first, last = order.iloc[0], order.iloc[-1]
        assert r.versions == vals.nunique(dropna=False)
        assert r.first_arrival == first["arrived_at"].to_pydatetime()
        assert r.last_arrival == last["arrived_at"].to_pydatetime()
        assert (r.first_value == first["value"]) or (math.isnan(r.first_value) and math.isnan(first["value"]))
        assert (r.last_value == last["value"]) or (math.isnan(r.last_value) and math.isnan(last["value"]))
    assert count == len(got)


def test_approx_sensor_counts(spark, data_dir):
    from sensorlake.functions import parse_sensor_id
    from sensorlake.operators.validate import valid_timed_readings

    raw = q.read_input(spark, data_dir, "raw_readings")
    valid = valid_timed_readings(raw).toPandas()
    valid["date"] = pd.to_datetime(valid["timestamp"]).dt.floor("D")
    exact = valid.groupby("date")["sensor_id"].nunique()
    for r in q.approx_distinct_sensors_per_day_query(spark, data_dir).collect():
        assert abs(r.sensors - exact[pd.Timestamp(r.date)]) <= 0.05 * exact[pd.Timestamp(r.date)]
    ids = raw.select(parse_sensor_id("sensor_id").alias("s")).toPandas()["s"].dropna()
    counts, n = ids.value_counts(), len(ids)
    got = {r.sensor_id: r.readings for r in q.approx_heavy_sensors_query(spark, data_dir).collect()}
    assert set(counts[counts >= 0.01 * n].index) <= set(got)
    assert all(counts[s] >= 0.009 * n and abs(c - counts[s]) <= 0.001 * n for s, c in got.items())


def test_silver_gold_reconcile(spark, data_dir, silver_pd):
    gold = q.read_input(spark, data_dir, "daily_sensor_summary").toPandas()
    got = _by_key(q.silver_gold_reconcile_query(spark, data_dir), ["sensor_id", "date"])
    timed = silver_pd[silver_pd["timestamp"].notna()].assign(date=lambda d: d["timestamp"].dt.floor("D"))
    fresh = timed.groupby(["sensor_id", "date"])["value"].agg(["size"])
    gold = gold[gold["date"].notna()]
    keys = set(map(tuple, fresh.reset_index()[["sensor_id", "date"]].astype(object).values)) | set(
        map(tuple, gold[["sensor_id", "date"]].astype(object).values)
    )
    assert len(got) == len({(int(a), pd.Timestamp(b)) for a, b in keys})
    statuses = {r.status for r in got.values()}
    assert statuses <= {"match", "mismatch", "missing_in_gold", "missing_in_silver"}


def test_value_forecast_continues_trend_and_cycle(spark):
    """A sensor rising by 2 a day with a bump at noon is forecast to go on so."""
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(1, start + dt.timedelta(hours=h), 2.0 * h / 24 + (5.0 if h % 24 == 12 else 0.0)) for h in range(24 * 4)]
    found = value_forecast(spark.createDataFrame(rows, "sensor_id int, timestamp timestamp, value double")).collect()
    t = np.array([(r[1] - TREND_EPOCH).total_seconds() / 86400 for r in rows])
    v = np.array([r[2] for r in rows])
    slope, icpt = np.polyfit(t, v, 1)
    assert len(found) == 24
    for r in found:
        at = r.forecast_time.replace(tzinfo=dt.timezone.utc)
        assert at.date() == dt.date(2024, 3, 5)
        same_hour = np.arange(len(v)) % 24 == at.hour
        cycle = (v - icpt - slope * t)[same_hour].mean()
        assert abs(r.predicted_value - (icpt + slope * (at - TREND_EPOCH).total_seconds() / 86400 + cycle)) < 1e-6
