"""Parsing landing JSON files into raw bronze rows.

Landing files arrive as rows of ``(file_name, arrived_at, content)``. A
``.jsonl`` (or ``.ndjson``) file holds one object per non-empty line; any
other file is one JSON array of flat objects. Each file or line is one
*document*; every document is parsed once with ``from_json`` on the
executors, so files are processed in parallel and no file passes through
the driver.

Bronze keeps texts as sent: a JSON string's content, or a number exactly as
written, which is quoted before parsing. Documents that
are not valid JSON of the expected shape yield no rows and are reported by
:func:`landing_rejects`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions import strip_space

RAW_FIELDS = ("timestamp", "sensor_id", "value")
BRONZE_COLUMNS = ("file_name", "arrived_at", *RAW_FIELDS)

_LINE_SUFFIXES = (".jsonl", ".ndjson")


def _text_schema(fields: Sequence[str]) -> str:
    return "array<struct<" + ",".join(f"`{f}`:string" for f in fields) + ">>"


def is_json_lines(file_name: Column) -> Column:
    name = F.lower(file_name)
    cond = F.lit(False)
    for suffix in _LINE_SUFFIXES:
        cond = cond | name.endswith(suffix)
    return cond


def landing_documents(files: DataFrame) -> DataFrame:
    """One row per document: the whole text of an array file, or one non-empty line.

    Columns: file_name, arrived_at, line (1-based, null for array files),
    doc, and is_line.
    """
    lines_flag = is_json_lines(F.col("file_name"))
    arrays = files.where(~lines_flag).select(
        "file_name",
        "arrived_at",
        F.lit(None).cast("int").alias("line"),
        F.col("content").alias("doc"),
        F.lit(False).alias("is_line"),
    )
    lines = (
        files.where(lines_flag)
        .select("file_name", "arrived_at", F.posexplode(F.split("content", "\n")).alias("_pos", "doc"))
        .where(strip_space("doc") != "")
        .select(
            "file_name",
            "arrived_at",
            (F.col("_pos") + 1).cast("int").alias("line"),
            "doc",
            F.lit(True).alias("is_line"),
        )
    )
    return arrays.unionByName(lines)


# What stands before a JSON number since the last one (whole strings are skipped), and the number.
NUMBER = (
    r'''\G([^"0-9-]*+(?:"(?:[^"\\]++|\\.)*+"[^"0-9-]*+)*+)'''
    r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*(?:[,\]}]|$))"
)
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def well_shaped(doc: Column, is_line: Column) -> Column:
    """Outer brackets of a document: ``[...]`` for an array file, ``{...}`` for a line.

    Parsers stop at the end of the first JSON value and some accept a lone
    object where an array is expected; this check rejects both cases.
    """
    body = strip_space(doc)
    return F.when(is_line, body.startswith("{") & body.endswith("}")).otherwise(
        body.startswith("[") & body.endswith("]")
    )


def parse_documents(docs: DataFrame, fields: Sequence[str] = RAW_FIELDS) -> DataFrame:
    """Add ``objects`` (array of text structs, null when invalid) and ``ok``.

    A document is parsed inside brackets of its own and must be their only
    element, so nothing may follow it. ``from_json`` with an array schema also
    accepts a lone object (it wraps it), so the outermost brackets are checked
    as well: an array document must be ``[...]`` and a line must be ``{...}``.
    """
    whole = F.concat(F.lit("["), F.regexp_replace("doc", NUMBER, '$1"$2"'), F.lit("]"))
    kind = _text_schema(fields)
    line = F.from_json(whole, kind, STRICT)
    array = F.from_json(whole, f"array<{kind}>", STRICT)
    parsed = F.when(F.col("is_line"), F.when(F.size(line) == 1, line)).otherwise(F.when(F.size(array) == 1, array[0]))
    objects = F.when(well_shaped(F.col("doc"), F.col("is_line")), parsed)
    return docs.withColumn("objects", objects).withColumn("ok", F.col("objects").isNotNull())


def document_rows(parsed: DataFrame, fields: Sequence[str] = RAW_FIELDS) -> DataFrame:
    """Raw text rows of parsed documents, one per JSON object: file_name, arrived_at and the field texts."""
    exploded = parsed.where("ok").select("file_name", "arrived_at", F.explode("objects").alias("o"))
    return exploded.where(F.col("o").isNotNull()).select(
        "file_name", "arrived_at", *[F.col(f"o.`{f}`").alias(f) for f in fields]
    )


def document_rejects(parsed: DataFrame) -> DataFrame:
    """Files and lines among parsed documents that are not valid."""
    return parsed.where(~F.col("ok")).select(
        "file_name",
        "arrived_at",
        "line",
        F.when(F.col("is_line"), F.lit("invalid_json_line"))
        .otherwise(F.lit("invalid_json_array"))
        .alias("reason"),
    )


def parse_landing(files: DataFrame, fields: Sequence[str] = RAW_FIELDS) -> DataFrame:
    """Raw text rows, one per JSON object: file_name, arrived_at and the field texts."""
    return document_rows(parse_documents(landing_documents(files), fields), fields)


def landing_rejects(files: DataFrame) -> DataFrame:
    """Files and lines that could not be parsed, for inspection and replay."""
    return document_rejects(parse_documents(landing_documents(files)))


def read_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """Landing files in a folder as rows of (file_name, arrived_at, content).

    Each file is read whole (``wholetext``), one row per file, by the
    executors in parallel; ``file_name`` is the file's path and
    ``arrived_at`` its modification time, taken from the file source's
    ``_metadata`` column. ``path`` may be a folder or a glob.
    """
    raw = spark.read.format("text").option("wholetext", True).load(path)
    return _landing_rows(raw)


def stream_landing_folder(spark: SparkSession, path: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """New files of a landing folder as a stream of (file_name, arrived_at, content).

    The file source remembers the files it has processed in the query's
    checkpoint, so a restarted query picks up only new files.
    """
    raw = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(path)
    )
    return _landing_rows(raw)


def _landing_rows(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("content"),
    )
