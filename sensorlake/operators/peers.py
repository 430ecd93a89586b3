"""Sensors that follow each other: correlations between all pairs of hourly series.

Readings are first averaged per sensor and hour, so a busy sensor weighs no
more than others, and each sensor becomes one row with its series. Sensors are
dealt into blocks of about ``BLOCK_SENSORS``; a task reads the blocks that it
compares by matrix products and returns only the best peers of each sensor. The
work grows with the square of the number of sensors, what is stored and shuffled
of the series only with their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions import MICROS_PER_HOUR, is_finite
from sensorlake.operators.pairs import block_pairs
from sensorlake.operators.robust import ensure_checkpoint_dir

BLOCK_SENSORS = 256
HOURS_AT_ONCE = 4096
LEAST_SPAN = 1e-6
SAME = 1e-9


def _pair(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Correlation of two (hours, values) series over their common hours; NaN if one hardly varies there."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    x, y = a[1][i], b[1][j]
    if min(np.ptp(x), np.ptp(y)) <= LEAST_SPAN:
        return np.nan
    x, y = ((v - v.mean()) / np.ptp(v) for v in (x, y))
    return float(x @ y / np.sqrt((x @ x) * (y @ y)))


def correlations(left: list, right: list, min_hours: int) -> tuple[np.ndarray, np.ndarray]:
    """Correlation and number of common hours of every (hours, values) series in ``left`` with every one in ``right``.

    NaN stands for pairs that cannot be compared. Where the common hours hold
    so little of a series' variation that the sums lose digits, the pair is
    computed by itself.
    """
    hours = np.unique(np.concatenate([s[0] for s in left + right]))
    places = [[np.searchsorted(hours, s[0]) for s in side] for side in (left, right)]
    centred = [[(s[1] - s[1].mean()) / max(np.ptp(s[1]), LEAST_SPAN) for s in side] for side in (left, right)]
    n, x, y, xx, yy, xy = np.zeros((6, len(left), len(right)))
    for start in range(0, len(hours), HOURS_AT_ONCE):
        dense = []
        for where, values in zip(places, centred):
            held, value = np.zeros((2, len(where), min(HOURS_AT_ONCE, len(hours) - start)))
            for k, (at, v) in enumerate(zip(where, values)):
                lo, hi = np.searchsorted(at, [start, start + HOURS_AT_ONCE])
                held[k, at[lo:hi] - start], value[k, at[lo:hi] - start] = 1, v[lo:hi]
            dense += [held, value]
        a, u, b, v = dense
        n += a @ b.T
        x += u @ b.T
        y += a @ v.T
        xx += u**2 @ b.T
        yy += a @ (v**2).T
        xy += u @ v.T
    enough = n >= max(min_hours, 2)
    n1 = np.maximum(n, 1)
    vx, vy = xx - x * x / n1, yy - y * y / n1
    with np.errstate(divide="ignore", invalid="ignore"):
        r = np.where(enough, (xy - x * y / n1) / np.sqrt(vx * vy), np.nan)
    spans = [np.array([np.ptp(s[1]) for s in side]) for side in (left, right)]
    faint = (vx <= 1e-5 * xx) | (vy <= 1e-5 * yy)
    faint |= (vx * spans[0][:, None] ** 2 <= n1 * LEAST_SPAN**2) | (vy * spans[1][None, :] ** 2 <= n1 * LEAST_SPAN**2)
    for i, j in np.argwhere(enough & faint):
        r[i, j] = _pair(left[i], right[j])
    return r, n.astype(np.int64)


def _best_peers(min_hours: int):
    """Function over pairs of blocks of series: rows that may hold the closest peer of a sensor."""

    def best(left: np.ndarray, right: np.ndarray, alone: bool) -> list[tuple]:
        sides = (left, left) if alone else (left, right)
        ids = [np.array([s["sensor_id"] for s in side]) for side in sides]
        r, n = correlations(*([(s["hours"], s["means"]) for s in side] for side in sides), min_hours)
        if alone:  # the same figure in both directions, to the last digit
            r = np.triu(r, 1) + np.triu(r, 1).T
        r[ids[0][:, None] == ids[1][None, :]] = np.nan
        found, ways = [], [(ids[0], ids[1], r, n)] if alone else [(ids[0], ids[1], r, n), (ids[1], ids[0], r.T, n.T)]
        for own, other, rs, ns in ways:
            for k in np.flatnonzero(~np.isnan(rs).all(axis=1)):
                near = np.flatnonzero(rs[k] >= np.nanmax(rs[k]) - SAME)
                near = near[np.lexsort((other[near], -rs[k][near]))]
                least = np.minimum.accumulate(other[near])
                near = near[other[near] == least]  # a peer with a larger id and a smaller correlation never wins
                found += [(own[k], other[m], ns[k, m], rs[k, m]) for m in near]
        return found

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs in batches:
            for p in pairs.itertuples():
                yield pd.DataFrame(best(p.left, p.right, p.low == p.high), columns=["sensor_id", "peer_id", "hours", "correlation"])

    return compare


def closest_peer_sensor(silver: DataFrame, min_hours: int = 24) -> DataFrame:
    """For each sensor the other one whose hourly means correlate most with its own.

    Two sensors are compared over the hours that both have, at least
    ``min_hours``, if both vary there. Among peers whose correlation is equal
    to nine places the smallest id is named. Sensors without any comparable
    one are left out; null times and non-finite values do not count.
    """
    hour = F.floor(F.unix_micros("timestamp") / F.lit(MICROS_PER_HOUR)).cast("long")
    timed = silver.where(F.col("timestamp").isNotNull() & F.col("sensor_id").isNotNull() & is_finite("value"))
    hourly = timed.groupBy("sensor_id", hour.alias("hour")).agg(F.avg(F.col("value").cast("double")).alias("mean"))
    series = (
        hourly.groupBy("sensor_id")
        .agg(F.array_sort(F.collect_list(F.struct("hour", "mean"))).alias("s"))
        .select("sensor_id", F.col("s.hour").alias("hours"), F.col("s.mean").alias("means"))
        .where((F.size("hours") >= min_hours) & (F.array_max("means") - F.array_min("means") > LEAST_SPAN))
    )
    number = max(1, -(-silver.agg(F.count_distinct("sensor_id")).first()[0] // BLOCK_SENSORS))
    block = F.pmod(F.xxhash64("sensor_id"), F.lit(number)).alias("block")
    grouped = series.groupBy(block).agg(F.collect_list(F.struct("sensor_id", "hours", "means")).alias("records"))
    ensure_checkpoint_dir(silver.sparkSession)
    pairs = block_pairs(grouped.checkpoint(), number)
    found = pairs.mapInPandas(_best_peers(min_hours), "sensor_id int, peer_id int, hours long, correlation double")
    best = F.max("correlation").over(Window.partitionBy("sensor_id"))
    near = found.withColumn("best", best).where(F.col("correlation") >= F.col("best") - F.lit(SAME))
    return near.groupBy("sensor_id").agg(F.min(F.struct("peer_id", "hours")).alias("p"), F.max("best").alias("correlation")).select(
        "sensor_id", "p.peer_id", "p.hours", "correlation"
    )
