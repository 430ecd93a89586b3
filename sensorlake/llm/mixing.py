"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the corpus in proportion to its weight, but no
more than ``max_epochs`` times what it holds. Sources that hit that cap are
clamped, and what they cannot take is shared among the rest by weight until
none is above its cap. A source then repeats its documents whole as often as
its target allows and takes the remaining fraction from its documents in a
seeded random order, up to the document that brings it closest to the target.

Only per-source sums and one cut-off for each source are joined to the
documents; a large source is never gathered in one task.

Defined cases: a null text has no words; a null source is a source of its own
and ranks last; rows alike in id and text are taken or left together; a corpus
without words takes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.scratch import stage

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS = 12


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """``sources`` plus ``weight``: 1 to ``cycle``, repeating, in code-point order of ``source`` with null last.

    Positions come from a range partitioning: each task numbers its own rows,
    and the counts of the tasks before it are added.
    """
    order = [F.col("source").isNull(), F.col("source")]
    numbered = stage(
        sources.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("part", F.spark_partition_id())
        .withColumn("place", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))),
        "sources",
    )
    parts = numbered.groupBy("part").count()
    before = parts.select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before"))
    position = F.col("before") + F.col("place")
    return numbered.join(before, "part").select(*sources.columns, (position % cycle + 1).cast("double").alias("weight"))


def fill_to_targets(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """``sources`` (with ``source_size`` and ``weight``) plus ``target``, which sum to the total size.

    Each round clamps the sources whose share exceeds their cap and raises the
    level, the share for each unit of weight, for the rest.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        row = sources.agg(
            F.sum("source_size").alias("total"),
            F.sum(F.when(full, cap).otherwise(0.0)).alias("taken"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open"),
            F.count_if(full).alias("clamped"),
        ).first()
        if row.clamped == clamped or not row.open:
            break
        clamped, level = row.clamped, max(level, (row.total - row.taken) / row.open)
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))


def mix_plan(docs: DataFrame, max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """For each source its size and target, its whole repetitions and the last key of its fractional one.

    ``docs`` has the columns ``source``, ``size`` and ``key`` (see :func:`sampling_key`).
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stage(fill_to_targets(stage(cyclic_weights(sizes), "source-weights"), max_epochs), "source-targets")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    plan = targets.withColumn("whole", whole.cast("int")).withColumn(
        "rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))
    )
    bucket = F.shiftright("key", 63 - BUCKET_BITS)
    keyed = docs.withColumn("bucket", bucket)
    sums = keyed.groupBy("source", "bucket").agg(F.sum("size").alias("n"))
    running = F.sum("n").over(Window.partitionBy("source").orderBy("bucket"))
    spans = sums.withColumn("upto", running).withColumn("before", F.col("upto") - F.col("n"))
    edge = stage(
        spans.alias("b")
        .join(plan.alias("p"), F.col("b.source").eqNullSafe(F.col("p.source")))
        .where("before <= rest and rest < upto")
        .select(F.col("b.source").alias("source"), "bucket", (F.col("rest") - F.col("before")).alias("left")),
        "mix-edges",
    )
    inside = (
        keyed.alias("d")
        .join(edge.alias("e"), F.col("d.source").eqNullSafe(F.col("e.source")) & (F.col("d.bucket") == F.col("e.bucket")))
        .select("d.source", "d.key", "d.size", "d.bucket", "e.left")
    )
    run = F.sum("size").over(Window.partitionBy("source", "bucket").orderBy("key", "size"))
    last = (
        inside.withColumn("run", run)
        .groupBy("source")
        .agg(
            F.max(F.when(F.col("run") - F.col("size") / 2 <= F.col("left"), F.col("key"))).alias("last"),
            (F.shiftleft(F.first("bucket"), 63 - BUCKET_BITS) - 1).alias("floor"),
        )
        .select(F.col("source").alias("edge_source"), F.coalesce("last", "floor").alias("last_key"))
    )
    return stage(
        plan.join(last, F.col("source").eqNullSafe(F.col("edge_source")), "left").select(
            F.col("source").alias("plan_source"), "source_size", "target", "whole", F.coalesce("last_key", F.lit(-1)).alias("last_key")
        ),
        "mix-plan",
    )


def sampling_key(ident: Column, text: Column, seed: int) -> Column:
    """Seeded random 63-bit key of a row, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), ident, text), 1)


def _measured(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    return stage(
        docs.select(
            docs[id_col].alias("id"),
            docs[source_col].alias("source"),
            word_count(docs[text_col]).alias("size"),
            sampling_key(docs[id_col], docs[text_col], seed).alias("key"),
        ),
        "word-counts",
    )


def copies_taken() -> Column:
    """How often the mix takes a row with its ``key`` and its source's plan."""
    return F.col("whole") + F.when(F.col("key") <= F.col("last_key"), 1).otherwise(0)


def mix_report(
    docs: DataFrame, max_epochs: float = 3.0, seed: int = 17, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """Per row: its size, its source's size and target, and the words the mix takes from it, repeats counted."""
    sizes = _measured(docs, id_col, text_col, source_col, seed)
    plan = mix_plan(sizes.drop("id"), max_epochs, seed)
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).select(
        F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * copies_taken()).cast("long").alias("taken")
    )


def mix_documents(
    docs: DataFrame, max_epochs: float = 3.0, seed: int = 17, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """The rows of ``docs``, all columns, each as often as the mix takes it."""
    plan = mix_plan(_measured(docs, id_col, text_col, source_col, seed).drop("id"), max_epochs, seed)
    names = [f"c{i}" for i in range(len(docs.columns))]
    ident, text, source = (F.col(names[docs.columns.index(c)]) for c in (id_col, text_col, source_col))
    keyed = docs.toDF(*names).withColumn("key", sampling_key(ident, text, seed))
    taken = keyed.join(plan, source.eqNullSafe(F.col("plan_source"))).withColumn("copies", copies_taken()).where("copies > 0")
    return taken.select(*names, F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(*names).toDF(*docs.columns)
