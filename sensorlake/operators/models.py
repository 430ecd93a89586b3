"""Per-sensor models built from aggregations: trend, daily-cycle clusters,
forecasts and anomaly scores.

Training data is reduced with map-side combinable aggregates (moments,
regression sums, per-hour means, discrete medians) before anything is
ordered or iterated, so the cost per sensor is bounded by the number of
hours in a day, not by how many readings the sensor sent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions import strip_space, MICROS_PER_DAY, MICROS_PER_HOUR, is_finite, utc_day, utc_hour_of_day
from sensorlake.operators.robust import ensure_checkpoint_dir

TREND_EPOCH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
HOURS = 24


def _days_since(ts: Column, epoch: dt.datetime) -> Column:
    start = int(epoch.timestamp()) * 1_000_000
    return (F.unix_micros(ts) - F.lit(start)).cast("double") / F.lit(float(MICROS_PER_DAY))


def _finite_timed(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("timestamp").isNotNull() & is_finite("value"))


def sensor_linear_trend(silver: DataFrame, epoch: dt.datetime = TREND_EPOCH) -> DataFrame:
    """Least-squares line value = intercept + slope_per_day * t per sensor, with r2.

    t is days since ``epoch``. Slope and intercept need two distinct times;
    r2 is null when all values are equal.
    """
    rows = _finite_timed(silver).select(
        "sensor_id", _days_since(F.col("timestamp"), epoch).alias("t"), F.col("value").cast("double").alias("v")
    )
    agg = rows.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop("t").alias("_vt"),
        F.var_pop("v").alias("_vv"),
        F.covar_pop("t", "v").alias("_c"),
        F.avg("t").alias("_mt"),
        F.avg("v").alias("_mv"),
    )
    has_line = F.col("_vt") > 0
    slope = F.when(has_line, F.col("_c") / F.col("_vt"))
    r2 = F.when(has_line & (F.col("_vv") > 0), (F.col("_c") * F.col("_c")) / (F.col("_vt") * F.col("_vv")))
    return agg.select(
        "sensor_id",
        "n",
        slope.alias("slope_per_day"),
        F.when(has_line, F.col("_mv") - slope * F.col("_mt")).alias("intercept"),
        r2.alias("r2"),
    )


def hourly_profiles(silver: DataFrame) -> DataFrame:
    """Standardised 24-hour mean profile per sensor with readings in every UTC hour.

    Sensors whose hourly means are all equal (deviation 0) are left out.
    """
    rows = _finite_timed(silver)
    hourly = rows.groupBy("sensor_id", utc_hour_of_day(F.col("timestamp")).alias("h")).agg(
        F.avg(F.col("value").cast("double")).alias("m")
    )
    per_sensor = hourly.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("_hours"),
        F.sort_array(F.collect_list(F.struct("h", "m"))).alias("_hm"),
    )
    full = per_sensor.where(F.col("_hours") == HOURS).select(
        "sensor_id", F.transform("_hm", lambda x: x["m"]).alias("_p")
    )
    mean = F.aggregate("_p", F.lit(0.0), lambda acc, x: acc + x) / F.lit(float(HOURS))
    full = full.withColumn("_mu", mean)
    var = F.aggregate("_p", F.lit(0.0), lambda acc, x: acc + (x - F.col("_mu")) * (x - F.col("_mu"))) / F.lit(
        float(HOURS)
    )
    full = full.withColumn("_sd", F.sqrt(var))
    return full.where(F.col("_sd") > 0).select(
        "sensor_id", F.transform("_p", lambda x: (x - F.col("_mu")) / F.col("_sd")).alias("profile")
    )


def _nearest(profile: Column, centres: list[list[float]]) -> tuple[Column, Column]:
    """Index of the nearest centre (ties to the lower index) and the Euclidean distance to it.

    The centres travel as one array literal and the distances are computed
    with higher-order functions, so a new set of centres does not need new
    generated code.
    """
    lit = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    dists = F.transform(
        lit,
        lambda c: F.sqrt(
            F.aggregate(F.zip_with(profile, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x)
        ),
    )
    best_d = F.array_min(dists)
    return (F.array_position(dists, best_d) - 1).cast("int"), best_d


def sensor_profile_clustering(silver: DataFrame, k: int = 4, max_rounds: int = 50) -> DataFrame:
    """k-means on standardised hourly profiles; the k smallest sensor ids seed the centres.

    Each round assigns every profile to the nearest centre (ties to the lower
    number) and moves each centre to its members' mean; an empty centre stays.
    The loop stops when assignments repeat or after ``max_rounds``. Profiles
    stay distributed; only the k centres (k x 24 numbers) and the count of
    moved sensors travel to the driver and back.
    """
    profiles = hourly_profiles(silver).persist()
    try:
        seeds = profiles.orderBy("sensor_id").limit(k).collect()
        centres = [list(r["profile"]) for r in seeds]
        if not centres:
            return profiles.select(
                "sensor_id", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("distance")
            ).limit(0)
        ensure_checkpoint_dir(profiles.sparkSession)
        current = profiles.withColumn("cluster", F.lit(-1))
        previous = None
        for round_no in range(max_rounds):
            best, best_d = _nearest(F.col("profile"), centres)
            assigned = current.select(
                "sensor_id",
                "profile",
                best.alias("cluster"),
                best_d.alias("distance"),
                (best != F.col("cluster")).alias("_moved"),
            )
            # Cached per round; every tenth round a reliable checkpoint cuts
            # the lineage so the plan stays small. The data is one row per sensor.
            assigned = assigned.checkpoint() if round_no % 10 == 9 else assigned.persist()
            # One aggregation gives the members' means for the new centres and
            # the number of sensors that changed cluster.
            stats = (
                assigned.groupBy("cluster")
                .agg(
                    F.count(F.when(F.col("_moved"), F.lit(1))).alias("_moved"),
                    *[F.avg(F.col("profile")[i]).alias(f"c{i}") for i in range(HOURS)],
                )
                .collect()
            )
            if previous is not None:
                previous.unpersist()
            previous = assigned
            current = assigned.drop("distance", "_moved")
            if round_no > 0 and sum(r["_moved"] for r in stats) == 0:
                break
            for r in stats:
                centres[r["cluster"]] = [r[f"c{i}"] for i in range(HOURS)]
        return assigned.select("sensor_id", F.col("cluster").cast("int"), F.col("distance").cast("double"))
    finally:
        profiles.unpersist()


def value_forecast(silver: DataFrame, epoch: dt.datetime = TREND_EPOCH) -> DataFrame:
    """Hourly forecasts for the day after each sensor's last reading day.

    Model per sensor: a least-squares trend over time plus the mean residual
    of each UTC hour of day (a daily cycle). Hours the sensor never reported
    use no cycle correction.
    """
    hourly = (
        _finite_timed(silver)
        .groupBy("sensor_id", utc_hour_of_day(F.col("timestamp")).alias("h"))
        .agg(
            F.avg(F.col("value").cast("double")).alias("_v"),
            F.avg(_days_since(F.col("timestamp"), epoch)).alias("_t"),
            F.count(F.lit(1)).alias("_n"),
            F.max("timestamp").alias("_last"),
        )
    )
    level = hourly.groupBy("sensor_id").agg((F.sum(F.col("_v") * F.col("_n")) / F.sum("_n")).alias("_mean"), F.max("_last").alias("_last"))
    model = sensor_linear_trend(silver, epoch).join(level, "sensor_id").select(
        "sensor_id", F.coalesce("slope_per_day", F.lit(0.0)).alias("_slope"), F.coalesce("intercept", "_mean").alias("_icpt"), "_last"
    )
    next_day = F.timestamp_micros(F.unix_micros(utc_day(F.col("_last"))) + F.lit(MICROS_PER_DAY))
    grid = model.select(
        "sensor_id",
        "_slope",
        "_icpt",
        F.explode(F.sequence(F.lit(0), F.lit(HOURS - 1))).alias("h"),
        next_day.alias("_day"),
    ).withColumn("forecast_time", F.timestamp_micros(F.unix_micros("_day") + F.col("h") * F.lit(MICROS_PER_HOUR)))
    out = grid.join(hourly.select("sensor_id", "h", "_v", "_t"), ["sensor_id", "h"], "left")
    t = _days_since(F.col("forecast_time"), epoch)
    # The mean residual of an hour follows from its mean value and mean time, as the trend is a line.
    cycle = F.col("_v") - (F.col("_icpt") + F.col("_slope") * F.col("_t"))
    return out.select(
        "sensor_id",
        "forecast_time",
        (F.col("_icpt") + F.col("_slope") * t + F.coalesce(cycle, F.lit(0.0))).alias("predicted_value"),
    )


def reading_anomaly_model(silver: DataFrame, readings: DataFrame, dimension: DataFrame | None = None) -> DataFrame:
    """Score readings against robust per-sensor, per-hour norms learned from silver.

    The norm of a (sensor, UTC hour) is its lower median and median absolute
    deviation (MAD); sensors or hours without history fall back to the norm
    of their sensor type across all sensors, then to the global norm.
    score is |value - expected| / (1.4826 * MAD), the robust z-score;
    is_anomaly flags scores above 5. ``readings`` are validated readings with
    a timestamp (sensor_id, timestamp, value, ...).
    """
    hist = _finite_timed(silver).select(
        "sensor_id",
        F.lower(strip_space("sensor_type")).alias("_type"),
        utc_hour_of_day(F.col("timestamp")).alias("h"),
        F.col("value").cast("double").alias("v"),
    )

    def norm(df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
        med = df.groupBy(*keys).agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY v)").alias(f"{prefix}_med"))
        dev = df.join(med, keys).withColumn("_d", F.abs(F.col("v") - F.col(f"{prefix}_med")))
        mad = dev.groupBy(*keys).agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _d)").alias(f"{prefix}_mad"))
        return med.join(mad, keys)

    by_sensor = norm(hist, ["sensor_id", "h"], "_s")
    by_type = norm(hist, ["_type", "h"], "_t")
    median = lambda c: F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})")
    middle = hist.agg(median("v").alias("_g_med"))  # one row, whatever the history
    spread = hist.crossJoin(F.broadcast(middle)).agg(median("abs(v - _g_med)").alias("_g_mad"))
    overall = middle.crossJoin(F.broadcast(spread))
    types = hist.select("sensor_id", "_type").distinct()
    if dimension is not None:
        reg = dimension.select(F.col("sensor_id").try_cast("int").alias("sensor_id"), F.lower(strip_space("sensor_type")).alias("_type"))
        types = types.unionByName(reg).groupBy("sensor_id").agg(F.min("_type").alias("_type"))
    else:
        types = types.groupBy("sensor_id").agg(F.min("_type").alias("_type"))
    scored = (
        readings.withColumn("h", utc_hour_of_day(F.col("timestamp")))
        .join(types, "sensor_id", "left")
        .join(by_sensor, ["sensor_id", "h"], "left")
        .join(by_type, ["_type", "h"], "left")
        .crossJoin(F.broadcast(overall))
    )
    use_sensor = F.col("_s_mad") > 0
    use_type = F.col("_t_mad") > 0
    expected = F.when(use_sensor, F.col("_s_med")).when(use_type, F.col("_t_med")).otherwise(F.col("_g_med"))
    mad = F.when(use_sensor, F.col("_s_mad")).when(use_type, F.col("_t_mad")).otherwise(F.col("_g_mad"))
    score = F.abs(F.col("value").cast("double") - expected) / (F.lit(1.4826) * mad)
    return scored.select(
        *[c for c in readings.columns],
        expected.alias("expected"),
        score.alias("score"),
        F.coalesce(score > F.lit(5.0), F.lit(True)).alias("is_anomaly"),
    )
