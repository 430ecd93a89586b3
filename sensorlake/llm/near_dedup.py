"""Near-duplicate documents by circulant MinHash, confirmed on full shingle sets.

A first permutation scatters the shingles of a text over a circle of ``CIRCLE``
places. One second permutation, shifted by k places, gives coordinate k of the
signature, so all coordinates of a shingle are one contiguous slice of a table
that is built once. Bands of coordinates bring similar documents together.

Documents with equal shingle sets are one class, and only one of each class
goes on. Buckets with the same members are compared once, and a bucket whose
members all share a larger one not at all, so a set travels little more than once. Within a bucket the
exact Jaccard similarity of all members comes from products of their incidence
matrices, in blocks of bounded size; a block returns the links that hold its
connected members together, never all pairs. The probability that a pair at
the threshold shares no band is ``(1 - 0.75**4)**32``, about 5 in a million.

Defined cases: a null text and one without words have an empty set and link
with nothing; a text with fewer words than a shingle is one shingle; rows that
share an id are one document with several texts; an empty input gives an empty
result. Rows with a null id are classed with each other only through their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.llm.components import connected_components
from sensorlake.llm.exact_dedup import filter_size, probe, slot_filter
from sensorlake.llm.scratch import small_batches, stage
from sensorlake.llm.text_arrays import mix, shingles, text_blocks

WIDTH = 5
THRESHOLD = (75, 100)
BANDS, ROWS = 32, 4
CIRCLE = 1 << 20
BLOCK_DOCS, BLOCK_SHINGLES = 1024, 1_000_000


def circulant_table(coordinates: int, seed: int = 5) -> np.ndarray:
    """Row s holds the second permutation at places s, s+1, ... of the circle: all coordinates of a shingle at s."""
    around = np.random.default_rng(seed).permutation(CIRCLE).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([around, around[: coordinates - 1]]), coordinates)


def signatures(hashes: np.ndarray, begins: np.ndarray, table: np.ndarray, step: int = 1 << 14) -> np.ndarray:
    """MinHash signature of each set ``hashes[begins[i]:begins[i + 1]]``; the largest value throughout for an empty one."""
    out = np.full((len(begins) - 1, table.shape[1]), CIRCLE, np.uint32)
    place = (hashes >> np.uint64(44)).astype(np.int64)
    for a in range(0, len(hashes), step):
        b = min(a + step, len(hashes))
        first, last = np.searchsorted(begins, a, "right") - 1, np.searchsorted(begins, b, "left")
        sets = np.arange(first, last)
        sets = sets[begins[sets + 1] > np.maximum(begins[sets], a)]
        least = np.minimum.reduceat(table[place[a:b]], np.maximum(begins[sets], a) - a, axis=0)
        out[sets] = np.minimum(out[sets], least)
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, n_shingles, set_key, bands)."""
    table = circulant_table(BANDS * ROWS)
    for batch in batches:
        for row, raw, offsets in text_blocks(batch.column(1)):
            hashes, begins = shingles(raw, offsets, WIDTH)
            sizes = np.diff(begins)
            coordinates = signatures(hashes, begins, table).reshape(len(sizes), BANDS, ROWS).astype(np.uint64)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(sizes), BANDS))
            for k in range(ROWS):
                keys = mix(keys * np.uint64(CIRCLE + 1) + coordinates[:, :, k])
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(k)))]) for k in (1, 2)]
            set_keys = np.stack([s[begins[1:]] - s[begins[:-1]] for s in sums], axis=1)
            full = np.flatnonzero(sizes)
            band_ends = np.cumsum(np.where(sizes > 0, BANDS, 0))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(row, len(sizes)),
                    pa.array(sizes.astype(np.int64)),
                    pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(sizes), [None, pa.py_buffer(set_keys.tobytes())]).cast(pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], band_ends]), pa.int32()), pa.array(keys[full].ravel().view(np.int64))),
                ],
                ["id", "n_shingles", "set_key", "bands"],
            )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, shingles)."""
    for batch in batches:
        for row, raw, offsets in text_blocks(batch.column(1)):
            hashes, begins = shingles(raw, offsets, WIDTH)
            sets = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(sets)), sets], ["id", "shingles"])


def _links_in_block(ids: np.ndarray, side: np.ndarray, sets: list[np.ndarray], share: tuple[int, int]) -> list[tuple[int, int]]:
    """Links that connect what is similar between side 0 and side 1 of a block (or within side 0 if it stands alone)."""
    left = np.flatnonzero(side == 0)
    right = np.flatnonzero(side == 1) if side.any() else left
    sizes = np.array([len(s) for s in sets])
    flat = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    fresh = np.concatenate([[True], flat[1:] != flat[:-1]])
    counts = np.diff(np.append(np.flatnonzero(fresh), len(flat)))
    number = np.cumsum(fresh) - 1
    shared = counts > 1
    column = np.cumsum(shared)[number] - 1
    owner, column = owner[shared[number]], column[shared[number]]
    common = np.zeros((len(left), len(right)), np.float32)
    width = 4096
    for a in range(0, int(shared.sum()), width):
        lo, hi = np.searchsorted(column, [a, a + width])
        incidence = np.zeros((len(sets), width), np.float32)
        incidence[owner[lo:hi], column[lo:hi] - a] = 1
        common += incidence[left] @ incidence[right].T
    union = sizes[left][:, None] + sizes[right][None, :] - common
    similar = share[1] * common.astype(np.float64) >= share[0] * union.astype(np.float64)
    # spanning links: every node takes the smallest label around it until nothing changes
    similar &= ids[left][:, None] != ids[right][None, :]
    label = np.arange(len(sets))
    rows, cols = np.nonzero(similar)
    a, b = left[rows], right[cols]
    while len(a):
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            break
    moved = np.flatnonzero(label != np.arange(len(sets)))
    return [(int(ids[k]), int(ids[label[k]])) for k in moved]


def _compare(share: tuple[int, int]):
    """Arrow function over rows sorted by block: (block, side, id, shingles) to links (a, b)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = None, []

        def links() -> pa.RecordBatch:
            found = []
            if len(held) > 1:
                found = _links_in_block(np.array([h[1] for h in held]), np.array([h[0] for h in held]), [h[2] for h in held], share)
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            names, sides, ids = (batch.column(k).to_pylist() for k in range(3))
            sets = batch.column(3)
            begin, values = sets.offsets.to_numpy(), sets.values.to_numpy()
            for k, name in enumerate(names):
                if name != block:
                    yield links()
                    block, held = name, []
                held.append((sides[k], ids[k], values[begin[k] : begin[k + 1]].copy()))
        yield links()

    return compare


def _without_covered_buckets(members: DataFrame) -> DataFrame:
    """``members`` (id, bucket, n, blocks) without the buckets whose members all have the same other bucket as their largest."""
    largest = members.groupBy("id").agg(F.max(F.struct("n", "bucket"))["bucket"].alias("largest"))
    meeting = members.join(largest, "id").groupBy("bucket").agg(F.min("largest").alias("low"), F.max("largest").alias("high"))
    covered = (F.col("low") == F.col("high")) & (F.col("low") != F.col("bucket"))
    return members.join(meeting.where(~covered).select("bucket"), "bucket", "left_semi")


def similar_links(sketches: DataFrame, texts: DataFrame, share: tuple[int, int] = THRESHOLD) -> DataFrame:
    """Links (a, b) that connect all rows of ``sketches`` (id, n_shingles, bands) with a chain of similar ones.

    A bucket is split into blocks by its number of members and shingles, and
    every pair of blocks is compared in a task of its own. Full sets are made
    anew from ``texts`` (id, text), only for documents that share a bucket: a
    Bloom filter of their ids keeps the other texts out of the join.
    """
    members = stage(sketches.select("id", "n_shingles", F.explode("bands").alias("bucket")), "band-members")
    buckets = (
        members.groupBy("bucket")
        .agg(
            F.count("*").alias("n"),
            F.sum("n_shingles").alias("total"),
            F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("who"),
        )
        .where("n > 1")
        .groupBy("n", "who")
        .agg(F.min("bucket").alias("bucket"), F.first("total").alias("total"))
    )
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_DOCS, F.col("total") / BLOCK_SHINGLES)).cast("int")
    buckets = stage(buckets.select("bucket", "n", blocks.alias("blocks")), "shared-buckets")
    own = F.pmod(F.xxhash64("id", F.lit(3)), F.col("blocks")).cast("int")
    low, high = F.least("own", "other"), F.greatest("own", "other")
    slots = filter_size(buckets.count())
    sharing = probe(members, "bucket", slot_filter(buckets.select("bucket"), slots), slots, "shared").where("shared")
    shared = stage(sharing.join(buckets, "bucket").select("id", "bucket", "n", "blocks"), "shared-members")
    dealt = stage(
        _without_covered_buckets(shared)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("id", F.xxhash64("bucket", low, high).alias("block"), (F.col("own") > F.col("other")).cast("int").alias("side")),
        "blocks",
    )
    compared = dealt.select("id").distinct()
    slots = filter_size(compared.count())
    candidates = probe(texts, "id", slot_filter(compared, slots), slots, "compared").where("compared").select("id", "text")
    sets = stage(candidates.mapInArrow(_full_sets, "id long, shingles array<long>"), "full-sets")
    rows = dealt.join(sets, "id").select("block", "side", "id", "shingles")
    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(_compare(share), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``<id_col>, n_shingles, component_id, kept``.

    Documents are linked when their sets of five-word shingles have a Jaccard
    similarity of at least 0.75; a component is named by its smallest id, and
    that document is the one to keep.
    """
    schema = T.StructType(
        [
            T.StructField("id", docs.schema[id_col].dataType),
            T.StructField("n_shingles", T.LongType()),
            T.StructField("set_key", T.BinaryType()),
            T.StructField("bands", T.ArrayType(T.LongType())),
        ]
    )
    small_batches(docs.sparkSession)
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    sketches = stage(rows.mapInArrow(_sketch, schema), "sketches")
    classes = stage(
        sketches.where("n_shingles > 0 and id is not null").groupBy("set_key").agg(F.min("id").alias("first"), F.count("*").alias("n")),
        "set-classes",
    )
    firsts = sketches.alias("s").join(
        classes.alias("c"), (F.col("s.set_key") == F.col("c.set_key")) & (F.col("s.id") == F.col("c.first"))
    ).select("s.id", "s.n_shingles", "s.bands")
    links = similar_links(firsts, rows.select(F.col("id").cast("long").alias("id"), "text"))
    copies = (
        sketches.where("n_shingles > 0").join(classes.where("n > 1"), "set_key").where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    )
    components = connected_components(links.union(copies))
    return sketches.select("id", "n_shingles").join(components, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"),
    )
