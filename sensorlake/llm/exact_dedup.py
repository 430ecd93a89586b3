"""Exact deduplication by two passes over a Bloom filter, in DataFrame operations only.

The first pass hashes every text to two slots of a bit field and keeps the
slots that more than one row hit. The second pass probes that filter: a text
whose slots were both hit more than once may be repeated, and only such rows
are shuffled and grouped by their digest. All other rows are unique for
certain and pass straight through.

The filter has about 16 slots for each row and at most 2**30 (128 MB as
bitmaps), so broadcasting it is safe at any input size. Beyond that size it lets more unique rows into
the shuffle; the result is the same.

Defined cases: a null text counts as the empty text; rows with a null id rank
after all others; of rows that tie on text and id, exactly one is kept; an
empty input gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.scratch import stage

SPACE = r"[\x20\x09-\x0D]+"
SLOTS_PER_ROW = 16
MIN_SLOTS, MAX_SLOTS = 1 << 20, 1 << 30


def text_digest(text: Column) -> Column:
    """SHA-256, in lowercase hex, of the text with each run of white space made one space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " "), 256)


def _slot(key: Column, seed: int, slots: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(slots)) + 1


def slot_filter(keys: DataFrame, slots: int, least: int = 1) -> DataFrame:
    """Bitmaps (bucket, bits) of the slots that at least ``least`` rows of ``keys`` (one column) hit."""
    hits = keys.select(F.explode(F.array(*(_slot(F.col(keys.columns[0]), s, slots) for s in (1, 2)))).alias("slot"))
    repeated = hits.groupBy("slot").count().where(F.col("count") >= least)
    return repeated.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )


def probe(rows: DataFrame, key: str, bitmaps: DataFrame, slots: int, flag: str) -> DataFrame:
    """``rows`` plus ``flag``: both slots of the column ``key`` are set in the filter."""
    out, flags = rows, []
    for seed in (1, 2):
        slot = _slot(F.col(key), seed, slots)
        side = F.broadcast(bitmaps.select(F.col("bucket").alias(f"_bucket{seed}"), F.col("bits").alias(f"_bits{seed}")))
        out = out.join(side, F.bitmap_bucket_number(slot) == F.col(f"_bucket{seed}"), "left")
        position = F.bitmap_bit_position(slot).cast("int")
        byte = F.conv(F.hex(F.substring(F.col(f"_bits{seed}"), F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10)
        flags.append(F.coalesce(F.getbit(byte.cast("int"), position % 8) == 1, F.lit(False)))
    return out.select(*(F.col(f"`{c}`") for c in rows.columns), (flags[0] & flags[1]).alias(flag))


def filter_size(rows: int) -> int:
    """Slots of a filter for so many keys."""
    return min(MAX_SLOTS, max(MIN_SLOTS, 1 << (SLOTS_PER_ROW * max(rows, 1) - 1).bit_length()))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with the row of its group that stays.

    Returns ``<id_col>, keep_id, group_size, kept, text_sha256``.
    """
    digests = stage(
        docs.select(
            docs[id_col].alias("id"), text_digest(docs[text_col]).alias("digest"), F.monotonically_increasing_id().alias("row")
        ),
        "text-digests",
    )
    slots = filter_size(digests.count())
    flagged = probe(digests, "digest", slot_filter(digests.select("digest"), slots, 2), slots, "maybe_repeated")
    candidates = flagged.where("maybe_repeated")
    groups = stage(
        candidates.groupBy("digest").agg(
            F.count("*").alias("group_size"), F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first")
        ),
        "copy-groups",
    )
    grouped = candidates.join(groups, "digest").select(
        "id", F.col("first.id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "digest"
    )
    alone = flagged.where("not maybe_repeated").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest"
    )
    return grouped.unionByName(alone).withColumnsRenamed({"id": id_col, "digest": "text_sha256"})


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, without later copies of a text.

    Unique rows never leave their task; of equal texts the row with the
    smallest id stays. Rows that tie on text and id leave one of them.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    keyed = docs.toDF(*names)
    ident, text = (F.col(names[docs.columns.index(c)]) for c in (id_col, text_col))
    digests = stage(keyed.select(text_digest(text).alias("digest")), "text-digests")
    slots = filter_size(digests.count())
    rows = keyed.withColumn("digest", text_digest(text))
    flagged = probe(rows, "digest", slot_filter(digests, slots, 2), slots, "maybe_repeated")
    first = (
        flagged.where("maybe_repeated")
        .groupBy("digest")
        .agg(F.min_by(F.struct(*names), F.struct(ident.isNull(), ident)).alias("kept"))
        .select("kept.*")
    )
    return flagged.where("not maybe_repeated").select(*names).unionByName(first).toDF(*docs.columns)
