"""Catalog tables of the lakehouse: namespaces, loads, scans and creation.

Tables are Parquet data-source tables registered in the session catalog and
addressed by name. A :class:`Lakehouse` names the four layer namespaces
``<env>_dimensions``, ``<env>_bronze``, ``<env>_silver`` and ``<env>_gold``;
when it has a ``root``, each namespace is created at ``<root>/<namespace>``,
otherwise under the warehouse directory.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from sensorlake.sources.partitions import add_partitions, children, current_partitions, quoted, replace_partitions

LAYERS = ("dimensions", "bronze", "silver", "gold")


@dataclass(frozen=True)
class Lakehouse:
    """Names and locations of the layer namespaces of one environment."""

    env: str = "dev"
    root: str | None = None

    def namespace(self, layer: str) -> str:
        return f"{self.env}_{layer}"

    def table(self, layer: str, name: str) -> str:
        return f"{self.namespace(layer)}.{name}"

    @property
    def sensor_config(self) -> str:
        return self.table("dimensions", "sensor_config")

    @property
    def registration_rejects(self) -> str:
        return self.table("dimensions", "registration_rejects")

    @property
    def sensor_history(self) -> str:
        return self.table("dimensions", "sensor_history")

    @property
    def bronze(self) -> str:
        return self.table("bronze", "sensor_data")

    @property
    def landing_rejects(self) -> str:
        return self.table("bronze", "landing_rejects")

    @property
    def file_log(self) -> str:
        return self.table("bronze", "landing_file_log")

    @property
    def carried_log(self) -> str:
        return self.table("bronze", "carried_file_log")

    @property
    def quarantine(self) -> str:
        return self.table("bronze", "quarantine")

    @property
    def withdrawn_readings(self) -> str:
        return self.table("bronze", "withdrawn_readings")

    @property
    def silver(self) -> str:
        return self.table("silver", "sensor_data")

    @property
    def reading_changes(self) -> str:
        return self.table("silver", "reading_changes")

    @property
    def carried_changes(self) -> str:
        return self.table("gold", "carried_changes")

    @property
    def changed_days(self) -> str:
        return self.table("gold", "changed_days")

    @property
    def gold(self) -> str:
        return self.table("gold", "daily_sensor_summary")

    def layer_tables(self) -> list[str]:
        """Every table the layer jobs write, fully qualified."""
        return [
            self.sensor_config,
            self.registration_rejects,
            self.sensor_history,
            self.bronze,
            self.landing_rejects,
            self.file_log,
            self.carried_log,
            self.quarantine,
            self.withdrawn_readings,
            self.silver,
            self.table("silver", "high_water"),
            self.table("silver", "latest_readings"),
            self.reading_changes,
            self.carried_changes,
            self.changed_days,
            self.gold,
            self.table("gold", "streamed_daily_summary"),
        ]

    def attach(self, spark: SparkSession) -> list[str]:
        """Register layer tables that exist on storage but not in this session's catalog.

        A new application with an in-memory catalog starts without tables;
        this re-registers each one over the folder committed last, with the
        newest committed version of every partition, so jobs resume instead
        of loading again. A folder whose first write never committed is
        ignored. Returns the names attached. Needs ``root``; a persistent
        metastore makes it unnecessary.
        """
        if not self.root:
            raise ValueError("attach needs a lakehouse with a root folder")
        self.create_layers(spark)
        attached = []
        for name in self.layer_tables():
            if spark.catalog.tableExists(name):
                continue
            ns, table = name.split(".")
            path = committed_folder(spark, f"{self.root.rstrip('/')}/{ns}.db", table)
            if path is None:
                continue
            if not _register(spark, name, path):
                continue
            attached.append(name)
        return attached

    def create_layers(self, spark: SparkSession) -> None:
        """Create the four namespaces if missing; any failure is raised."""
        for layer in LAYERS:
            ns = self.namespace(layer)
            location = f" LOCATION '{self.root.rstrip('/')}/{ns}.db'" if self.root else ""
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns}{location}")


def shared_scratch_root(spark: SparkSession) -> str:
    """The cluster's shared folder for written intermediate tables.

    This is ``spark.checkpoint.dir`` as the session names it. Only a session
    on one machine may leave it unset; it then uses the warehouse directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


@contextmanager
def written_once(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` as a table in the shared scratch folder, for as long as the block runs.

    Whatever reads it several times computes it once, and a lost executor
    costs no recomputation.
    """
    spark = df.sparkSession
    folder = f"{shared_scratch_root(spark)}/sensorlake/once-{uuid.uuid4().hex}"
    try:
        df.write.mode("errorifexists").parquet(folder)
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def fresh_lakehouse(spark: SparkSession, prefix: str = "run") -> Lakehouse:
    """A lakehouse with a new, unused environment name under the shared scratch root."""
    env = f"{prefix}_{uuid.uuid4().hex[:12]}"
    return Lakehouse(env=env, root=f"{shared_scratch_root(spark)}/sensorlake/{env}")


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Every row and column of a stored table, as stored."""
    return spark.table(name)


def _namespace_location(spark: SparkSession, name: str) -> str:
    ns = name.split(".")[0] if "." in name else spark.catalog.currentDatabase()
    return spark.catalog.getDatabase(ns).locationUri.rstrip("/")


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{_namespace_location(spark, name)}/{name.split('.')[-1]}__{uuid.uuid4().hex[:12]}"


def committed_folder(spark: SparkSession, namespace_folder: str, table: str) -> str | None:
    """The folder of ``table`` that was committed last, known by the ``_SUCCESS`` file Spark leaves."""
    found = []
    for folder in (table, f"{table}__*"):
        marker = spark._jvm.org.apache.hadoop.fs.Path(f"{namespace_folder}/{folder}/_SUCCESS")
        statuses = marker.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marker)
        found += [(s.getModificationTime(), s.getPath().getParent().toString()) for s in statuses or []]
    return max(found)[1] if found else None


SCHEMA = "_schema"


def _register(spark: SparkSession, name: str, folder: str) -> bool:
    """Register the table stored in ``folder``; false if nothing there tells its columns.

    A partitioned table keeps its columns beside its files, in ``_schema/<partition column>``,
    as it has no file at all while it is empty.
    """
    kept = children(spark, f"{folder}/{SCHEMA}")
    if kept:
        columns = spark.read.parquet(f"{folder}/{SCHEMA}/{kept[0]}").schema
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
        spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet PARTITIONED BY (`{unquote(kept[0])}`) LOCATION {quoted(folder)}")
    elif all(child.startswith(("_", ".")) for child in children(spark, folder)):
        return False
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION {quoted(folder)}")
    if places := current_partitions(spark, folder):
        add_partitions(spark, name, places)
    return True


def create_table(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder and register it as table ``name`` once the write has committed.

    What a stopped write leaves behind is neither taken for the table nor in
    the way of the next attempt. Partitions are registered many at a time.
    """
    spark = df.sparkSession
    folder = _new_folder(spark, name)
    if partition_by is None:
        df.write.format("parquet").mode("errorifexists").option("path", folder).saveAsTable(name)
        return spark.table(name)
    df.write.mode("errorifexists").partitionBy(partition_by).parquet(folder)
    stored = df.select(*[c for c in df.columns if c != partition_by], partition_by)
    spark.createDataFrame([], stored.schema).write.parquet(f"{folder}/{SCHEMA}/{quote(partition_by, safe='')}")
    _register(spark, name, folder)
    return spark.table(name)


def load_overwrite(df: DataFrame, name: str) -> DataFrame:
    """Create or replace an unpartitioned table with exactly the rows of ``df``.

    The rows are written to a new folder beside the namespace's tables, and
    only then is the table pointed at it (``CREATE`` or ``SET LOCATION``), a
    single catalog change: readers see the old rows or the new ones, and a
    failed write leaves the table as it was. The previous files are left in
    place for readers that are still scanning them.
    """
    spark = df.sparkSession
    path = _new_folder(spark, name)
    df.write.format("parquet").mode("errorifexists").save(path)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet LOCATION '{path}'")
    return spark.table(name)


def load_if_absent(spark: SparkSession, name: str, source: Callable[[], DataFrame]) -> DataFrame:
    """Create ``name`` from ``source()`` only if no such table exists.

    ``source`` is a callable so that an existing table never opens its input.
    Load failures are raised.
    """
    if not spark.catalog.tableExists(name):
        create_table(source(), name)
    return spark.table(name)


def partitioned_create(df: DataFrame, name: str, partition_by: str, cluster_by: str | None = None) -> DataFrame:
    """Write ``df`` as a new table partitioned by one column; fail if it exists.

    Rows are rebalanced by the partition column first, so a partition
    directory gets a few large files instead of one file per task, while
    adaptive execution still splits a hot partition over several tasks.
    With ``cluster_by`` the files of each partition instead hold sorted,
    disjoint ranges of that column (see ``operators.layout.cluster_plan``).
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        raise ValueError(f"table {name} already exists")
    if cluster_by is None:
        return create_table(df.hint("rebalance", partition_by), name, partition_by).select(*df.columns)
    from sensorlake.operators.layout import cluster_plan

    with written_once(df) as rows:  # the plan reads them three times
        return create_table(cluster_plan(rows, partition_by, cluster_by), name, partition_by).select(*df.columns)


def partitioned_replace(df: DataFrame, name: str, partition_by: str) -> DataFrame:
    """Replace a partitioned table, or create it, with exactly the rows of ``df``.

    The rows are written whole before the table is pointed at them, so a
    failed write leaves the old rows. The columns stay those of the table.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        return partitioned_create(df, name, partition_by)
    with written_once(df) as rows:
        replace_partitions(rows, name, partition_by, touched=spark.table(name))
    return spark.table(name).select(*df.columns)
