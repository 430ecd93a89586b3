"""Replacing partitions of a stored table without touching the files it is read from.

New versions of partitions are written to a folder of their own under the
table's, ``_changes/<number>``, and count from the moment that write has
committed. The catalog is then pointed at them, partition by partition. A job
that stops while writing leaves the table as it was; one that stops later has
left whole partitions, old or new, and :func:`current_partitions` finds the new
ones again for a session that starts without a catalog.

Replaced files stay for readers that still scan them. :func:`replaced_folders`
lists what no longer serves the table, for a storage policy of yours to remove.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
CHANGES, TOUCHED, COMMITTED = "_changes", "_touched", "_SUCCESS"
AT_ONCE = 500  # partitions added by one statement
MOVES_AT_ONCE = 8  # statements that each point one partition at its new folder


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let each task list many partitions of a table; Spark starts one for each partition otherwise, up to 10,000."""
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", spark.conf.get("spark.sql.shuffle.partitions"))


def children(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, sorted; none if it does not exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in files.listStatus(path)) if files.exists(path) else []


def quoted(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_folder(spark: SparkSession, table: str) -> str:
    """Where a stored table lies."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    return details[-1].data_type.rstrip("/")


def _spec(folder: str) -> str:
    """The SQL partition of a folder such as ``date=2024-03-10 00%3A00%3A00``."""
    column, value = folder.split("=", 1)
    return f"PARTITION (`{unquote(column)}` = {'null' if value == NO_VALUE else quoted(unquote(value))})"


def add_partitions(spark: SparkSession, table: str, places: dict[str, str]) -> None:
    """Add partitions, given as folder name and path, in as few statements as possible."""
    list_in_few_tasks(spark)
    each = [f"{_spec(name)} LOCATION {quoted(path)}" for name, path in places.items()]
    for k in range(0, len(each), AT_ONCE):
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(each[k : k + AT_ONCE])}")


def _change(spark: SparkSession, folder: str) -> tuple[list[str], list[str]]:
    """(partitions that a change wrote, partitions that it left without rows)."""
    written = [name for name in children(spark, folder) if "=" in name]
    touched = [name for name in children(spark, f"{folder}/{TOUCHED}") if "=" in name]
    return written, sorted(set(touched) - set(written))


def next_change(spark: SparkSession, table: str) -> str:
    """The folder for the next change of a table. One writer at a time is assumed."""
    changes = f"{table_folder(spark, table)}/{CHANGES}"
    last = max((int(name.split("-")[0]) for name in children(spark, changes)), default=0)
    return f"{changes}/{last + 1:08d}-{uuid.uuid4().hex[:8]}"


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Whether the write of a change has finished."""
    return COMMITTED in children(spark, folder)


def replace_partitions(
    df: DataFrame, table: str, partition_by: str, touched: DataFrame | None = None, rebalance: bool = True, folder: str | None = None
) -> None:
    """Replace the partitions that ``df`` has rows of; all others keep their files.

    Partitions in ``touched`` that ``df`` has no rows of are dropped; to find
    them ``df`` is read a second time, so it should be a stored table then. With
    ``rebalance`` each partition gets a few files rather than one per task;
    adaptive execution splits one that is too large for a task. ``folder`` is
    that of :func:`next_change`.
    """
    spark = df.sparkSession
    list_in_few_tasks(spark)
    folder = folder or next_change(spark, table)
    if touched is not None:
        filled = df.select(F.col(partition_by).alias("_filled")).distinct()
        emptied = touched.select(partition_by).distinct().join(filled, F.col(partition_by).eqNullSafe(F.col("_filled")), "left_anti")
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))  # each mark is a file, so its rows' size must not decide
        marks = emptied.withColumn("touched", F.lit(True)).repartition(tasks, partition_by)
        marks.write.partitionBy(partition_by).parquet(f"{folder}/{TOUCHED}")
    rows = df.select(*spark.table(table).columns)
    rows = rows.hint("rebalance", partition_by) if rebalance else rows
    rows.write.mode("append").partitionBy(partition_by).parquet(folder)
    written, emptied = _change(spark, folder)
    known = {r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    moves = [f"ALTER TABLE {table} {_spec(name)} SET LOCATION {quoted(f'{folder}/{name}')}" for name in written if name in known]
    with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
        list(pool.map(spark.sql, moves))
    add_partitions(spark, table, {name: f"{folder}/{name}" for name in written if name not in known})
    for name in emptied:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {_spec(name)}")
    spark.catalog.refreshTable(table)


def current_partitions(spark: SparkSession, folder: str) -> dict[str, str]:
    """Name and path of every partition of the table in ``folder``, after all committed changes."""
    places = {name: f"{folder}/{name}" for name in children(spark, folder) if "=" in name}
    for number in children(spark, f"{folder}/{CHANGES}"):
        change = f"{folder}/{CHANGES}/{number}"
        if is_committed(spark, change):
            written, emptied = _change(spark, change)
            places |= {name: f"{change}/{name}" for name in written}
            for name in emptied:
                places.pop(name, None)
    return places


def replaced_folders(spark: SparkSession, table: str) -> list[str]:
    """Partition folders under a table's own that newer ones have replaced, or whose write never committed."""
    folder = table_folder(spark, table)
    changes = [f"{folder}/{CHANGES}/{number}" for number in children(spark, f"{folder}/{CHANGES}")]
    stored = [f"{parent}/{name}" for parent in (folder, *changes) for name in children(spark, parent) if "=" in name]
    return sorted(set(stored) - set(current_partitions(spark, folder).values()))
