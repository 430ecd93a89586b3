"""Compaction and clustering of a partitioned table, without changing any row.

Each table partition (e.g. one date of gold) is rewritten into ``f`` files,
where ``f`` is the partition's row count divided by ``max_rows_per_file``,
rounded up, but never more than the files it had. Within a partition, rows
are split into ``f`` contiguous ranges of the clustering key and each range
is sorted, so every file holds a sorted key range disjoint from the others
(the one-column case of Z-ordering is exactly this range clustering).

The ranges come from approximate quantiles of the key in each partition, found
in one aggregation, so a few far-off keys do not crowd the others into one
file; rows are then range-partitioned by (partition, range) and sorted within tasks. A large partition is therefore spread over several
tasks. Adaptive execution sets the number of tasks by the size of the data,
and can only merge adjacent ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.merge import touched_partitions
from sensorlake.sources.partitions import replace_partitions
from sensorlake.sources.tables import written_once

DEFAULT_MAX_ROWS_PER_FILE = 2_000_000
QUANTILES = 200


def cluster_plan(
    df: DataFrame,
    partition_by: str,
    cluster_by: str,
    max_rows_per_file: int = DEFAULT_MAX_ROWS_PER_FILE,
    source_file: str | None = None,
) -> DataFrame:
    """Rows of ``df`` arranged for writing: ranged by (partition, bucket), sorted by key.

    With ``source_file``, a column that names the file of each row and is
    not written, no partition gets more files than it is read from.
    """
    p, k = partition_by, cluster_by
    key = F.col(k).cast("double")
    steps = [q / QUANTILES for q in range(1, QUANTILES)]
    aggs = [F.count(F.lit(1)).alias("_rows"), F.percentile_approx(key, steps, 10 * QUANTILES).alias("_quantiles")]
    if source_file:
        aggs.append(F.countDistinct(source_file).alias("_files"))
    stats = df.groupBy(p).agg(*aggs)
    files = F.ceil(F.col("_rows") / F.lit(max_rows_per_file))
    if source_file:
        files = F.least(files, F.greatest(F.col("_files"), F.lit(1)))
    files = F.greatest(files, F.lit(1)).cast("long")

    def cut(i: Column) -> Column:
        return F.get("_quantiles", F.greatest(F.floor(i * QUANTILES / F.col("_nfiles")).cast("int") - 1, F.lit(0)))

    cuts = F.when(F.col("_nfiles") > 1, F.transform(F.sequence(F.lit(1), F.col("_nfiles") - 1), cut))
    stats = stats.withColumn("_nfiles", files).withColumn("_cuts", cuts).select(p, "_cuts")
    joined = df.join(stats, df[p].eqNullSafe(stats[p]), "left").drop(stats[p])
    bucket = F.when(F.col("_cuts").isNotNull(), F.size(F.filter("_cuts", lambda cut: cut < key)))
    bucketed = joined.withColumn("_bucket", F.coalesce(bucket, F.lit(0)).cast("long"))
    return (
        bucketed.repartitionByRange(F.col(p).asc_nulls_first(), F.col("_bucket"))
        .sortWithinPartitions(F.col(p).asc_nulls_first(), F.col("_bucket"), F.col(k))
        .select(*[c for c in df.columns if c != source_file])
    )


def compact_and_cluster(
    spark: SparkSession,
    table: str,
    partition_by: str = "date",
    cluster_by: str = "sensor_id",
    partitions: DataFrame | None = None,
    max_rows_per_file: int = DEFAULT_MAX_ROWS_PER_FILE,
) -> DataFrame:
    """Rewrite ``table`` (or only the partition values in ``partitions``) compacted and clustered.

    Untouched partitions keep their files.
    """
    df = spark.table(table).withColumn("_file", F.col("_metadata.file_path"))
    if partitions is None:
        arranged = cluster_plan(df, partition_by, cluster_by, max_rows_per_file, "_file")
        replace_partitions(arranged, table, partition_by, rebalance=False)
        return spark.table(table)
    with written_once(partitions.select(partition_by).distinct()) as chosen:
        if not chosen.isEmpty():
            arranged = cluster_plan(touched_partitions(df, partition_by, chosen), partition_by, cluster_by, max_rows_per_file, "_file")
            replace_partitions(arranged, table, partition_by, rebalance=False)
    return spark.table(table)


def scattered_partitions(
    spark: SparkSession, table: str, partition_by: str, max_rows_per_file: int = DEFAULT_MAX_ROWS_PER_FILE, most_files: int = 1
) -> DataFrame:
    """Partition values of ``table`` that lie in more than ``most_files`` files for each one that their rows need."""
    files = spark.table(table).groupBy(partition_by).agg(
        F.count(F.lit(1)).alias("_rows"), F.countDistinct("_metadata.file_path").alias("_files")
    )
    return files.where(F.col("_files") > most_files * F.ceil(F.col("_rows") / max_rows_per_file)).select(partition_by)
