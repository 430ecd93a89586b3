"""Merging a source into a target by key, and upserting into a partitioned table.

``merge_rows`` is the relational core: target rows whose key equals a
source key take the source row, unmatched source rows are inserted, all
other target rows stay. It is one full outer join on the key, so each side
is shuffled once. Rows with a null key component can never match, so they
bypass the join entirely; this also keeps a pile of null-timestamp rows
from landing in one task.

A target row that matches two or more source rows makes the merge
ambiguous. The source is counted per key with a window that shares the
join's hash partitioning (no extra shuffle), and a filter raises an error
from the executors as soon as such a pair is met, so nothing is written.

``upsert`` stores the merge into a table partitioned by one column: only
partitions that receive or lose rows are read and written anew, the rest keep
their files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.sources.partitions import replace_partitions
from sensorlake.sources.tables import partitioned_create, written_once

AMBIGUOUS_MERGE = "ambiguous merge: a target row matches more than one source row"


def align_to(source: DataFrame, target: DataFrame) -> DataFrame:
    """Select the target's columns from ``source`` by name, cast to the target's types.

    A missing column raises; extra source columns are ignored.
    """
    missing = [c for c in target.columns if c not in source.columns]
    if missing:
        raise ValueError(f"source lacks target columns {missing}")
    return source.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.schema.fields])


def _all_not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def merge_on_condition(target: DataFrame, source: DataFrame, condition: str) -> DataFrame:
    """Merge ``source`` into ``target`` where the SQL predicate ``condition`` holds, without writing.

    ``condition`` refers to the two sides as ``target`` and ``source``, e.g.
    ``"target.k = source.k AND source.v IS NOT NULL"``. Semantics are those
    of :func:`merge_rows`. Target rows get an id for the ambiguity check;
    the target is checkpointed first (reliably) so the ids survive a
    recomputation after a lost executor. Equalities in the predicate become
    join keys, so the usual hash or sort-merge joins apply.
    """
    from sensorlake.operators.robust import ensure_checkpoint_dir

    src = align_to(source, target)
    columns = target.columns
    ensure_checkpoint_dir(target.sparkSession)
    t = target.withColumn("_tid", F.monotonically_increasing_id()).checkpoint()
    cond = F.expr(condition)
    pairs = t.alias("target").join(src.alias("source"), cond, "inner")
    per_target = pairs.groupBy(F.col("target._tid").alias("_tid")).agg(F.count(F.lit(1)).alias("_n"))
    checked = pairs.join(per_target, F.col("target._tid") == per_target["_tid"], "inner").where(
        F.when(F.col("_n") > 1, F.raise_error(F.lit(AMBIGUOUS_MERGE))).otherwise(F.lit(True))
    )
    updated = checked.select(*[F.col(f"source.`{c}`").alias(c) for c in columns])
    kept = t.alias("target").join(src.alias("source"), cond, "left_anti").select(*columns)
    inserted = src.alias("source").join(t.alias("target"), cond, "left_anti").select(*columns)
    return kept.unionByName(updated).unionByName(inserted)


def merge_rows(target: DataFrame, source: DataFrame, on: Sequence[str] | str, with_origin: bool = False) -> DataFrame:
    """Merge ``source`` into ``target`` on equality of the ``on`` columns, without writing.

    ``on`` may also be a SQL predicate over ``target`` and ``source``; see
    :func:`merge_on_condition`.

    Matched target rows (each repeat) take every column of the source row,
    nulls included; unmatched source rows are added, duplicates included;
    other target rows are kept. Evaluating the result raises when a target
    row matches two or more source rows.

    With ``with_origin`` a column ``_origin`` tells ``target`` (kept),
    ``matched`` or ``source`` (inserted), and ``_old_<c>`` holds each
    matched row's previous value of every non-key column.
    """
    if isinstance(on, str):
        if with_origin:
            raise ValueError("with_origin needs a key list")
        return merge_on_condition(target, source, on)
    on = list(on)
    columns = target.columns
    rest = [c for c in columns if c not in on]
    src = align_to(source, target)

    keyed = _all_not_null(on)
    t_keyed = target.where(keyed).select(*on, *[F.col(c).alias(f"_t_{c}") for c in rest], F.lit(True).alias("_in_t"))
    s_keyed = src.where(keyed).select(
        *on,
        *[F.col(c).alias(f"_s_{c}") for c in rest],
        F.lit(True).alias("_in_s"),
        F.count(F.lit(1)).over(Window.partitionBy(*on)).alias("_s_n"),
    )
    joined = t_keyed.join(s_keyed, on, "full_outer")
    ambiguous = F.col("_in_t") & (F.col("_s_n") > 1)
    checked = joined.where(
        F.when(ambiguous, F.raise_error(F.lit(AMBIGUOUS_MERGE))).otherwise(F.lit(True))
    )
    from_source = F.col("_in_s").isNotNull()
    out_cols = [F.col(k) for k in on] + [
        F.when(from_source, F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c) for c in rest
    ]
    origin = (
        F.when(F.col("_in_t").isNull(), F.lit("source"))
        .when(from_source, F.lit("matched"))
        .otherwise(F.lit("target"))
    )
    old_cols = [f"_old_{c}" for c in rest] if with_origin else []
    extra = [origin.alias("_origin")] + [F.col(f"_t_{c}").alias(f"_old_{c}") for c in rest] if with_origin else []
    merged = checked.select(*out_cols, *extra).select(*columns, *(["_origin"] + old_cols if with_origin else []))

    def passthrough(df: DataFrame, label: str) -> DataFrame:
        out = df.where(~keyed)
        if with_origin:
            out = out.withColumn("_origin", F.lit(label))
            for c in rest:
                out = out.withColumn(f"_old_{c}", F.lit(None).cast(df.schema[c].dataType))
        return out

    return merged.unionByName(passthrough(target, "target")).unionByName(passthrough(src, "source"))


def partition_values(df: DataFrame, column: str) -> list:
    """Distinct values of a partition column: at most one per table partition.

    Timestamps come as exact instants in UTC. Spark would hand them over as
    local times of this process, where the hour that clocks repeat in autumn
    stands for two instants.
    """
    if not isinstance(df.schema[column].dataType, T.TimestampType):
        return [r[0] for r in df.select(column).distinct().collect()]
    micros = df.select(F.unix_micros(column)).distinct().collect()
    return [None if r[0] is None else instant(r[0]) for r in micros]


def instant(micros: int) -> dt.datetime:
    """The UTC time so many microseconds after the epoch."""
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def _exact(value) -> Column:
    if isinstance(value, dt.datetime) and value.tzinfo:
        return F.timestamp_micros(F.lit((value - instant(0)) // dt.timedelta(microseconds=1)))
    return F.lit(value)


def in_partitions(df: DataFrame, column: str, values: list) -> DataFrame:
    """Rows of ``df`` in the given partitions, null included; prunes partitions when planning."""
    present = [v for v in values if v is not None]
    cond = F.col(column).isin([_exact(v) for v in present]) if present else F.lit(False)
    if len(present) < len(values):
        cond = cond | F.col(column).isNull()
    return df.where(cond)


def touched_partitions(target: DataFrame, partition_by: str, touched: DataFrame) -> DataFrame:
    """Rows of ``target`` in the partitions that ``touched``, a stored table, names; null included.

    The values never leave the executors' plan: the scan of ``target`` is
    pruned to them while the query runs.
    """
    p = partition_by
    named = touched.groupBy(p).agg(F.count(F.lit(1)).alias("_n")).where("_n > 0").select(p)  # a filter makes pruning worth it
    rows = target.join(named, p, "left_semi").select(*target.columns)
    if touched.where(F.col(p).isNull()).isEmpty():
        return rows
    return rows.unionByName(target.where(F.col(p).isNull()))


def write_merged(merged: DataFrame, table: str, partition_by: str, cluster_by: str | None = None, touched: DataFrame | None = None) -> None:
    """Replace the partitions of ``merged``, clustered and sorted by ``cluster_by`` when given."""
    if cluster_by is None and touched is None:
        replace_partitions(merged, table, partition_by)
        return
    from sensorlake.operators.layout import cluster_plan

    with written_once(merged) as rows:
        if cluster_by is None:
            replace_partitions(rows, table, partition_by, touched)
            return
        arranged = cluster_plan(rows, partition_by, cluster_by)
        replace_partitions(arranged, table, partition_by, touched, rebalance=False)


def upsert(
    source: DataFrame,
    table: str,
    on: Sequence[str] | str,
    partition_by: str,
    cluster_by: str | None = None,
) -> DataFrame:
    """Upsert ``source`` into ``table`` with :func:`merge_rows` semantics.

    Creates the table, partitioned by ``partition_by``, when it is absent.
    Otherwise only partitions holding matched or inserted rows are read and
    rewritten. When the partition column is part of the key, those are the
    partitions of the source; otherwise the old partitions of matched rows
    are found first, and partitions left empty are dropped. An ambiguous
    match raises before anything is committed, leaving the table unchanged.

    With ``cluster_by``, every rewritten partition (or the new table) is
    written as files with sorted, disjoint ranges of that column, so no
    separate compaction pass is needed for them.
    """
    spark = source.sparkSession
    if not spark.catalog.tableExists(table):
        return partitioned_create(source, table, partition_by, cluster_by)
    target, p = spark.table(table), partition_by
    with written_once(align_to(source, target)) as src:
        if not isinstance(on, str) and p in on:
            write_merged(merge_rows(touched_partitions(target, p, src), src, on), table, p, cluster_by)
            return spark.table(table)
        # Partition column outside the key: a matched row may leave its partition.
        if isinstance(on, str):
            matched = target.alias("target").join(src.alias("source"), F.expr(on), "left_semi")
        else:
            matched = target.join(src.where(_all_not_null(on)).select(*on).distinct(), list(on), "left_semi")
        with written_once(src.select(p).union(matched.select(p)).distinct()) as touched:
            write_merged(merge_rows(touched_partitions(target, p, touched), src, on), table, p, cluster_by, touched)
        return spark.table(table)
