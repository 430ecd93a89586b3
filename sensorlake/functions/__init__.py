"""Column expressions shared by every job."""

from sensorlake.functions.parse import (
    SENSOR_ID_PATTERN,
    TIMESTAMP_PATTERN,
    VALUE_PATTERN,
    is_finite,
    parse_sensor_id,
    parse_timestamp,
    parse_value,
    strip_space,
)
from sensorlake.functions.time import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    floor_utc,
    local_day,
    seconds_between,
    utc_day,
    utc_hour,
    utc_hour_of_day,
    utc_week,
)

__all__ = [
    "SENSOR_ID_PATTERN",
    "TIMESTAMP_PATTERN",
    "VALUE_PATTERN",
    "MICROS_PER_DAY",
    "MICROS_PER_HOUR",
    "MICROS_PER_SECOND",
    "floor_utc",
    "is_finite",
    "local_day",
    "parse_sensor_id",
    "parse_timestamp",
    "parse_value",
    "seconds_between",
    "strip_space",
    "utc_day",
    "utc_hour",
    "utc_hour_of_day",
    "utc_week",
]
