"""DuckDB SQL stating exactly what several named queries return.

Each constant runs over the input tables registered as views under their
own names (``raw_readings``, ``sensor_config``, ``measurements``,
``daily_sensor_summary``) and is named for the query it states. Instants
are returned as ``TIMESTAMPTZ``. The tests run both engines on the same
tables and compare the results as multisets.
"""

# Bronze rows with their three texts parsed by the validation rules: the
# accepted grammar of each field, then a cast; impossible dates and times
# become null.
_PARSED = r"""
parsed AS (
    SELECT
        file_name,
        arrived_at,
        CASE
            WHEN regexp_full_match(ts_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
                 AND (length(ts_t) = 10 OR (substr(ts_t, 12, 2) <= '23' AND substr(ts_t, 15, 2) <= '59'
                                            AND substr(ts_t, 18, 2) <= '59'))
            THEN timezone('UTC', TRY_CAST(replace(ts_t, 'T', ' ') AS TIMESTAMP))
        END AS timestamp,
        CASE WHEN regexp_full_match(id_t, '[+-]?[0-9]+') THEN TRY_CAST(id_t AS INTEGER) END AS sensor_id,
        CASE
            WHEN regexp_full_match(v_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan)|[+-]?(?i:infinity)')
            THEN TRY_CAST(v_t AS FLOAT)
        END AS value,
        timestamp AS timestamp_text,
        sensor_id AS sensor_id_text,
        value AS value_text
    FROM (
        SELECT *,
            regexp_replace(timestamp, '^\s+|\s+$', '', 'g') AS ts_t,
            regexp_replace(sensor_id, '^\s+|\s+$', '', 'g') AS id_t,
            regexp_replace(value, '^\s+|\s+$', '', 'g') AS v_t
        FROM raw_readings
    )
),
valid AS (SELECT * FROM parsed WHERE sensor_id IS NOT NULL AND value IS NOT NULL),
valid_timed AS (SELECT * FROM valid WHERE timestamp IS NOT NULL)
"""

_UTC_DAY = "timezone('UTC', date_trunc('day', timezone('UTC', {c})))"
_UTC_HOUR = "timezone('UTC', date_trunc('hour', timezone('UTC', {c})))"


def _day(c: str) -> str:
    return _UTC_DAY.format(c=c)


def _hour(c: str) -> str:
    return _UTC_HOUR.format(c=c)


VALIDATE_READINGS_SQL = f"""
WITH {_PARSED}
SELECT file_name, arrived_at, timestamp, sensor_id, value FROM valid
"""

CONFORM_TYPES_SQL = f"""
WITH {_PARSED}
SELECT file_name, arrived_at, timestamp, sensor_id, value FROM parsed
"""

DAILY_SUMMARY_SQL = f"""
WITH {_PARSED}
SELECT sensor_id, {_day("timestamp")} AS date,
       avg(value::DOUBLE) AS average_temperature, max(value) AS max_temperature, min(value) AS min_temperature
FROM valid
WHERE sensor_id IN (SELECT sensor_id FROM sensor_config)
GROUP BY ALL
"""

QUARANTINE_BAD_READINGS_SQL = f"""
WITH {_PARSED}
SELECT file_name, arrived_at, timestamp_text AS timestamp, sensor_id_text AS sensor_id, value_text AS value,
       CASE WHEN sensor_id IS NULL THEN 'bad_sensor_id'
            WHEN value IS NULL THEN 'bad_value'
            WHEN timestamp IS NULL THEN 'bad_timestamp'
            ELSE 'unknown_sensor' END AS reason
FROM parsed
WHERE sensor_id IS NULL OR value IS NULL OR timestamp IS NULL
   OR sensor_id NOT IN (SELECT sensor_id FROM sensor_config WHERE sensor_id IS NOT NULL)
"""

READING_DEDUP_LATEST_SQL = f"""
WITH {_PARSED},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, timestamp
                                 ORDER BY arrived_at DESC, value DESC, file_name DESC) AS rn,
           count(*) OVER (PARTITION BY sensor_id, timestamp) AS copies
    FROM valid_timed
)
SELECT sensor_id, timestamp, value, file_name, arrived_at, copies FROM ranked WHERE rn = 1
"""

EXACT_DUPLICATE_READINGS_SQL = """
SELECT timestamp, sensor_id, value, count(*) AS copies, count(DISTINCT file_name) AS files
FROM raw_readings GROUP BY ALL HAVING count(*) >= 2
"""

UNKNOWN_SENSOR_READINGS_SQL = f"""
WITH {_PARSED}
SELECT sensor_id, count(*) AS readings, min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM valid WHERE sensor_id NOT IN (SELECT sensor_id FROM sensor_config WHERE sensor_id IS NOT NULL)
GROUP BY sensor_id
"""

DUPLICATE_SENSOR_IDS_SQL = """
SELECT sensor_id, count(*) AS registrations,
       count(DISTINCT (sensor_name, sensor_type, unit)) AS distinct_rows
FROM sensor_config GROUP BY sensor_id HAVING count(*) >= 2
"""

SILENT_SENSORS_SQL = f"""
WITH {_PARSED}
SELECT DISTINCT sensor_id FROM sensor_config
WHERE sensor_id NOT IN (SELECT sensor_id FROM valid_timed)
"""

RETIRED_SENSOR_ROWS_SQL = """
SELECT sensor_id, count(*) AS rows, max(timestamp) AS last_timestamp
FROM measurements
WHERE sensor_id NOT IN (SELECT sensor_id FROM sensor_config WHERE sensor_id IS NOT NULL)
GROUP BY sensor_id
"""

DAY_BUCKET_SQL = f"""
SELECT sensor_id, timestamp, {_day("timestamp")} AS date FROM measurements
"""

GOLD_INITIAL_BUILD_SQL = f"""
SELECT sensor_id, {_day("timestamp")} AS date,
       avg(value::DOUBLE) AS average_temperature, max(value) AS max_temperature, min(value) AS min_temperature
FROM measurements GROUP BY ALL
"""

DAILY_SUMMARY_BY_TYPE_SQL = f"""
SELECT lower(trim(sensor_type)) AS sensor_type, {_day("timestamp")} AS date, count(*) AS readings,
       count(DISTINCT sensor_id) AS sensors, avg(value::DOUBLE) AS average, max(value) AS maximum,
       min(value) AS minimum
FROM measurements WHERE timestamp IS NOT NULL GROUP BY ALL
"""

HOURLY_SUMMARY_SQL = f"""
SELECT sensor_id, {_hour("timestamp")} AS hour, count(*) AS readings, avg(value::DOUBLE) AS average,
       max(value) AS max_value, min(value) AS min_value
FROM measurements WHERE timestamp IS NOT NULL GROUP BY ALL
"""

WEEKLY_SENSOR_SUMMARY_SQL = """
SELECT sensor_id, date_trunc('week', timestamp) AS week, count(*) AS readings, avg(value::DOUBLE) AS average,
       max(value) AS max_value, min(value) AS min_value
FROM measurements WHERE timestamp IS NOT NULL GROUP BY ALL
"""

DAILY_READING_COUNTS_SQL = f"""
SELECT sensor_id, {_day("timestamp")} AS date, count(*) AS readings, count(DISTINCT timestamp) AS distinct_times,
       min(timestamp) AS first_reading, max(timestamp) AS last_reading
FROM measurements WHERE timestamp IS NOT NULL GROUP BY ALL
"""

NAN_READINGS_REPORT_SQL = f"""
SELECT sensor_id, {_day("timestamp")} AS date, count(*) FILTER (WHERE isnan(value)) AS nan_rows, count(*) AS rows
FROM measurements GROUP BY ALL HAVING count(*) FILTER (WHERE isnan(value)) > 0
"""

VALUE_HISTOGRAM_SQL = """
SELECT lower(trim(sensor_type)) AS sensor_type, floor(value::DOUBLE) AS bin_start, count(*) AS readings
FROM measurements WHERE isfinite(value) GROUP BY ALL
"""

SILVER_PARTITION_STATS_SQL = """
SELECT sensor_id, count(*) AS rows, count(*) FILTER (WHERE timestamp IS NULL) AS null_timestamp_rows,
       count(timestamp) - count(DISTINCT timestamp) AS repeated_key_rows, max(ingestion_time) AS last_ingestion
FROM measurements GROUP BY sensor_id
"""

SENSOR_PERIOD_SUMMARY_SQL = """
SELECT sensor_id, count(*) AS rows, count(*) FILTER (WHERE isnan(value)) AS nan_rows,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
       avg(value::DOUBLE) FILTER (WHERE isfinite(value)) AS mean,
       stddev_samp(value::DOUBLE) FILTER (WHERE isfinite(value)) AS stddev,
       min(value) FILTER (WHERE isfinite(value)) AS min_value,
       max(value) FILTER (WHERE isfinite(value)) AS max_value
FROM measurements GROUP BY sensor_id
"""

FILE_ROW_COUNTS_SQL = f"""
WITH {_PARSED}
SELECT file_name, min(arrived_at) AS arrived_at, count(*) AS rows,
       count(*) FILTER (WHERE sensor_id IS NOT NULL AND value IS NOT NULL) AS valid_rows,
       min(timestamp) FILTER (WHERE sensor_id IS NOT NULL AND value IS NOT NULL) AS min_reading_time,
       max(timestamp) FILTER (WHERE sensor_id IS NOT NULL AND value IS NOT NULL) AS max_reading_time,
       count(DISTINCT sensor_id) FILTER (WHERE sensor_id IS NOT NULL AND value IS NOT NULL) AS distinct_sensors
FROM parsed GROUP BY file_name
"""

ARRIVAL_LAG_BY_DAY_SQL = f"""
WITH {_PARSED},
lagged AS (
    SELECT *, trunc((epoch_us(arrived_at) - epoch_us(timestamp)) / 1000000)::BIGINT AS lag FROM valid_timed
)
SELECT {_day("timestamp")} AS date, count(*) AS readings, avg(lag::DOUBLE) AS mean_lag_seconds,
       min(lag) AS min_lag_seconds, max(lag) AS max_lag_seconds,
       count(*) FILTER (WHERE lag > 86400) AS late_readings
FROM lagged GROUP BY ALL
"""

SENSOR_LATEST_READING_SQL = """
SELECT sensor_id, timestamp, value, sensor_name, sensor_type FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id
                                 ORDER BY timestamp DESC, value DESC, ingestion_time DESC,
                                          sensor_name DESC, sensor_type DESC) AS rn
    FROM measurements WHERE timestamp IS NOT NULL
) WHERE rn = 1
"""

READING_GAPS_SQL = """
SELECT sensor_id, prev AS gap_start, timestamp AS gap_end,
       trunc((epoch_us(timestamp) - epoch_us(prev)) / 1000000)::BIGINT AS gap_seconds
FROM (
    SELECT sensor_id, timestamp, lag(timestamp) OVER (PARTITION BY sensor_id ORDER BY timestamp) AS prev
    FROM (SELECT DISTINCT sensor_id, timestamp FROM measurements WHERE timestamp IS NOT NULL)
)
WHERE prev IS NOT NULL AND epoch_us(timestamp) - epoch_us(prev) > 21600000000
"""

SENSOR_LINEAR_TREND_SQL = """
WITH rows AS (
    SELECT sensor_id, (epoch_us(timestamp) - epoch_us(TIMESTAMPTZ '2024-01-01 00:00:00+00')) / 86400e6 AS t,
           value::DOUBLE AS v
    FROM measurements WHERE timestamp IS NOT NULL AND isfinite(value)
), agg AS (
    SELECT sensor_id, count(*) AS n, var_pop(t) AS vt, var_pop(v) AS vv, covar_pop(t, v) AS c,
           avg(t) AS mt, avg(v) AS mv
    FROM rows GROUP BY sensor_id
)
SELECT sensor_id, n,
       CASE WHEN vt > 0 THEN c / vt END AS slope_per_day,
       CASE WHEN vt > 0 THEN mv - (c / vt) * mt END AS intercept,
       CASE WHEN vt > 0 AND vv > 0 THEN c * c / (vt * vv) END AS r2
FROM agg
"""

UNIT_NORMALISED_DAILY_SUMMARY_SQL = f"""
WITH u AS (
    SELECT sensor_id, timestamp, value::DOUBLE AS v,
           CASE WHEN lower(trim(unit, ' ' || chr(9) || chr(10) || chr(13))) = 'fahrenheit' THEN 'Fahrenheit'
                WHEN lower(trim(unit, ' ' || chr(9) || chr(10) || chr(13))) IN ('celsius', '°c') THEN 'Celsius'
                WHEN lower(trim(unit, ' ' || chr(9) || chr(10) || chr(13))) = 'percent' THEN 'Percent'
                WHEN lower(trim(unit, ' ' || chr(9) || chr(10) || chr(13))) = 'hpa' THEN 'hPa'
                WHEN lower(trim(unit, ' ' || chr(9) || chr(10) || chr(13))) = 'ppm' THEN 'ppm'
                ELSE trim(unit, ' ' || chr(9) || chr(10) || chr(13)) END AS unit
    FROM measurements WHERE timestamp IS NOT NULL
), c AS (
    SELECT sensor_id, {_day("timestamp")} AS date,
           CASE WHEN unit = 'Fahrenheit' THEN 'Celsius' ELSE unit END AS unit,
           CASE WHEN unit = 'Fahrenheit' THEN (v - 32.0) * (5.0 / 9.0) ELSE v END AS v
    FROM u
)
SELECT sensor_id, date, unit, count(*) AS readings, avg(v) AS average, max(v) AS maximum, min(v) AS minimum
FROM c GROUP BY ALL
"""

# Query name -> SQL stating its result.
REFERENCE_SQL = {
    "conform_types": CONFORM_TYPES_SQL,
    "validate_readings": VALIDATE_READINGS_SQL,
    "daily_summary": DAILY_SUMMARY_SQL,
    "quarantine_bad_readings": QUARANTINE_BAD_READINGS_SQL,
    "reading_dedup_latest": READING_DEDUP_LATEST_SQL,
    "exact_duplicate_readings": EXACT_DUPLICATE_READINGS_SQL,
    "unknown_sensor_readings": UNKNOWN_SENSOR_READINGS_SQL,
    "duplicate_sensor_ids": DUPLICATE_SENSOR_IDS_SQL,
    "silent_sensors": SILENT_SENSORS_SQL,
    "retired_sensor_rows": RETIRED_SENSOR_ROWS_SQL,
    "day_bucket": DAY_BUCKET_SQL,
    "gold_initial_build": GOLD_INITIAL_BUILD_SQL,
    "daily_summary_by_type": DAILY_SUMMARY_BY_TYPE_SQL,
    "hourly_summary": HOURLY_SUMMARY_SQL,
    "weekly_sensor_summary": WEEKLY_SENSOR_SUMMARY_SQL,
    "daily_reading_counts": DAILY_READING_COUNTS_SQL,
    "nan_readings_report": NAN_READINGS_REPORT_SQL,
    "value_histogram": VALUE_HISTOGRAM_SQL,
    "silver_partition_stats": SILVER_PARTITION_STATS_SQL,
    "sensor_period_summary": SENSOR_PERIOD_SUMMARY_SQL,
    "file_row_counts": FILE_ROW_COUNTS_SQL,
    "arrival_lag_by_day": ARRIVAL_LAG_BY_DAY_SQL,
    "sensor_latest_reading": SENSOR_LATEST_READING_SQL,
    "reading_gaps": READING_GAPS_SQL,
    "sensor_linear_trend": SENSOR_LINEAR_TREND_SQL,
    "unit_normalised_daily_summary": UNIT_NORMALISED_DAILY_SUMMARY_SQL,
}
