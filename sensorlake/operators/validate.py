"""Conforming and validating raw bronze readings.

Bronze keeps what sensors sent as text. Silver accepts a reading when its
sensor id and value parse; the timestamp may still be null at that stage.
Rows that fail are not lost: ``quarantine`` labels each with the first
failed check so it can be inspected and replayed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions import parse_sensor_id, parse_timestamp, parse_value

# Target type of each raw reading field and the parser that produces it.
READING_PARSERS = {
    "timestamp": parse_timestamp,
    "sensor_id": parse_sensor_id,
    "value": parse_value,
}


def conform_types(df: DataFrame, parsers: Mapping[str, object] | None = None) -> DataFrame:
    """Replace each named text column by its parsed value, in place.

    One output row per input row; other columns pass through unchanged. The
    parsed values are unpacked from an array of one struct, so that a filter on
    them reads them; it would parse every text a second time otherwise.
    """
    parsers = dict(READING_PARSERS if parsers is None else parsers)
    parsed = F.struct(*[fn(F.col(name)).alias(name) for name, fn in parsers.items()])
    others = [c for c in df.columns if c not in parsers]
    return df.select(*others, F.inline(F.array(parsed))).select(*df.columns)


def require_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep rows whose named columns are all non-null.

    Unlike ``dropna`` this lets NaN through: only SQL null counts as absent.
    """
    cond: Column = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def validate_readings(raw: DataFrame) -> DataFrame:
    """Cast the three text fields and keep rows with a valid sensor id and value."""
    return require_not_null(conform_types(raw), ["sensor_id", "value"])


def valid_timed_readings(raw: DataFrame) -> DataFrame:
    """Valid readings that also carry a parseable timestamp."""
    return validate_readings(raw).where(F.col("timestamp").isNotNull())


QUARANTINE_REASONS = ("bad_sensor_id", "bad_value", "bad_timestamp", "unknown_sensor")


def quarantine(raw: DataFrame, dimension: DataFrame) -> DataFrame:
    """Bronze rows that silver rejects, unchanged, with the first failed check as ``reason``.

    Checks in order: sensor id, value, timestamp, registration in the
    dimension. Registration is tested with a left join against the
    dimension's distinct ids, so duplicate registrations never multiply rows.
    """
    ids = dimension.select(F.col("sensor_id").try_cast("int").alias("_known_id")).distinct()
    parsed = raw.withColumns(
        {
            "_id": parse_sensor_id("sensor_id"),
            "_value": parse_value("value"),
            "_ts": parse_timestamp("timestamp"),
        }
    )
    joined = parsed.join(ids, parsed["_id"] == ids["_known_id"], "left")
    reason = (
        F.when(F.col("_id").isNull(), F.lit("bad_sensor_id"))
        .when(F.col("_value").isNull(), F.lit("bad_value"))
        .when(F.col("_ts").isNull(), F.lit("bad_timestamp"))
        .when(F.col("_known_id").isNull(), F.lit("unknown_sensor"))
    )
    return (
        joined.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*raw.columns, "reason")
    )
