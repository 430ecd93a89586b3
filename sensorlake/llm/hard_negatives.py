"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

The search follows LEMP. Vectors lie in buckets of similar length. For every
coordinate a bucket has its unit vectors in sorted order. To reach a wanted
inner product with an anchor, a vector of the bucket needs a certain cosine,
and that leaves each coordinate a feasible range. The ranges of the anchor's
largest coordinates, its focus, are looked up in the sorted lists and
intersected; only what remains is scored exactly. The wanted score is the last
of the best found so far, so it rises from bucket to bucket, longest first.

A task takes a block of anchors and streams a slice of the buckets past it, so
it holds one block and one bucket at a time, and returns a fixed number of rows
for each anchor. No label and no length can fill a bucket beyond its size:
crowded lengths are dealt to several buckets.

Vectors are quantised to whole numbers, so scores are exact as long as they
stay below 2**53, and ties are real ties.

Defined cases: rows with a null label, a null vector, or a null or non-finite
component take no part; of vectors with fewer components the missing ones count
as 0; repeated rows are all found, but no anchor takes a row of its own id as a
positive, and of anchors that share an id the one with the smallest label and
vector counts; an anchor without a positive, and a positive without a suitable
negative, gives no row; an empty input gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.scratch import stage

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
#: Scores of negatives, in hundredths of the positive's score.
BAND = (30, 90)
BUCKET_ROWS, ANCHOR_ROWS = 2048, 8192
LENGTH_RATIO = 1.05  # between the longest and the shortest vector of a bucket
FOCUS = 3

#: An anchor looks for ``wanted`` rows in each band of scores; ``key`` tells its bands apart.
BANDS = "array<struct<key:long,low:double,high:double>>"
ITEMS = f"array<struct<id:long,label:string,vector:binary,bands:{BANDS}>>"


def _quantised(scale: int, size: int):
    """Arrow function: (id, label, is_anchor, vector) to the rows that take part, with whole-number vectors of ``size`` doubles."""

    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, valid = batch.column(3), batch.column(3).is_valid().to_numpy(zero_copy_only=False)
            sizes = np.where(valid, np.diff(lists.offsets.to_numpy()), 0)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            dense = np.zeros((len(sizes), size))
            dense[owner, place] = lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # nulls become NaN
            good = valid & np.isfinite(dense).all(axis=1)
            dense = np.floor(scale * dense[good])
            kept = batch.filter(pa.array(good))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns[:3], pa.array([v.tobytes() for v in dense], pa.binary()), pa.array(np.linalg.norm(dense, axis=1))],
                ["id", "label", "is_anchor", "vector", "length"],
            )

    return quantise


def _items(items: pa.StructArray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """(ids, labels, matrix) of a block or bucket."""
    vectors = b"".join(items.field("vector").to_pylist())
    return items.field("id").to_numpy(), items.field("label"), np.frombuffer(vectors).reshape(len(items), -1)


class Bucket:
    """Vectors of similar length with a sorted list for each coordinate."""

    def __init__(self, items: pa.StructArray):
        self.ids, labels, self.vectors = _items(items)
        coded = labels.dictionary_encode()
        self.labels = coded.indices.to_numpy()
        self.code = {name: k for k, name in enumerate(coded.dictionary.to_pylist())}
        lengths = np.linalg.norm(self.vectors, axis=1)
        self.longest = lengths.max()
        self.unit = self.vectors / np.where(lengths > 0, lengths, 1)[:, None]
        self.order = np.argsort(self.unit, axis=0)
        self.sorted = np.take_along_axis(self.unit, self.order, axis=0)

    def candidates(self, unit: np.ndarray, cosine: float) -> np.ndarray | None:
        """Places of the vectors that may have at least this cosine with an anchor's ``unit`` vector; None for all."""
        if cosine <= 0:
            return None
        ranges = []
        for f in np.argsort(-np.abs(unit))[:FOCUS]:
            spread = np.sqrt(max(1 - unit[f] ** 2, 0) * (1 - cosine**2)) + 1e-9
            low, high = unit[f] * cosine - spread, unit[f] * cosine + spread
            if unit[f] >= cosine:  # the anchor's own direction is feasible, and so is all beyond it
                high = 1.0 + 1e-9
            if -unit[f] >= cosine:
                low = -1.0 - 1e-9
            first, last = np.searchsorted(self.sorted[:, f], low), np.searchsorted(self.sorted[:, f], high, "right")
            ranges.append((last - first, f, first, last, low, high))
        ranges.sort()
        number, f, first, last, _, _ = ranges[0]
        if 2 * number > len(self.ids):
            return None
        found = self.order[first:last, f]
        for _, f, _, _, low, high in ranges[1:]:
            found = found[(self.unit[found, f] >= low) & (self.unit[found, f] <= high)]
        return found


class AnchorBlock:
    """Anchors and the best rows found so far in each of their bands."""

    def __init__(self, items: pa.StructArray, same_label: bool, wanted: int):
        self.ids, labels, self.vectors = _items(items)
        self.labels, self.same_label, self.wanted = labels.to_pylist(), same_label, wanted
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.bands = [[(b["key"], b["low"], b["high"]) for b in bands] for bands in items.field("bands").to_pylist()]
        self.best = [[(np.zeros(0), np.zeros(0, np.int64)) for _ in bands] for bands in self.bands]

    def _needed(self, k: int) -> float:
        """The least score that can still enter a band of anchor ``k``."""
        return min(max(low, found[0][-1]) if len(found[0]) == self.wanted else low for (_, low, _), found in zip(self.bands[k], self.best[k], strict=True))

    def meet(self, bucket: Bucket) -> None:
        """Take up the ids of ``bucket`` that are among the best of an anchor."""
        for k, length in enumerate(self.lengths):
            reach, needed = length * bucket.longest, self._needed(k)
            if needed > reach * (1 + 1e-9):
                continue
            found = bucket.candidates(self.vectors[k] / length, min(needed / reach, 1.0)) if reach > 0 else None
            if found is None:
                scores, ids, labels = bucket.vectors @ self.vectors[k], bucket.ids, bucket.labels
            else:
                scores, ids, labels = bucket.vectors[found] @ self.vectors[k], bucket.ids[found], bucket.labels[found]
            own = labels == bucket.code.get(self.labels[k], -1)
            fits = (own & (ids != self.ids[k]) if self.same_label else ~own) & (scores >= needed)
            scores, ids = scores[fits], ids[fits]
            for n, (_, low, high) in enumerate(self.bands[k]):
                inside = (scores >= low) & (scores <= high)
                if inside.any():
                    self.best[k][n] = self._first(*(np.concatenate(x) for x in zip(self.best[k][n], (scores[inside], ids[inside]), strict=True)))

    def _first(self, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``wanted`` highest scores; of equal ones the smaller ids."""
        if len(scores) > self.wanted:
            least = np.partition(scores, -self.wanted)[-self.wanted]
            scores, ids = scores[scores >= least], ids[scores >= least]
        order = np.lexsort((ids, -scores))[: self.wanted]
        return scores[order], ids[order]

    def result(self) -> pa.RecordBatch:
        found = [
            (anchor, key, scores, ids)
            for anchor, bands, best in zip(self.ids, self.bands, self.best, strict=True)
            for (key, _, _), (scores, ids) in zip(bands, best, strict=True)
        ]
        sizes = [len(f[2]) for f in found]
        columns = [np.repeat(np.array([f[k] for f in found], np.int64), sizes) for k in (0, 1)]
        columns += [np.concatenate([f[k] for f in found] + [np.zeros(0)]).astype(np.int64) for k in (3, 2)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "key", "id", "score"])


def _search(same_label: bool, wanted: int):
    """Arrow function over (block, slice, is_bucket, items), sorted with the anchors first: to the best rows of each slice."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, anchors = None, None
        for batch in batches:
            for *here, is_bucket, items in zip(*(batch.column(k).to_pylist() for k in range(3)), batch.column(3), strict=True):
                if not is_bucket:
                    if anchors:
                        yield anchors.result()
                    place, anchors = here, AnchorBlock(items.values, same_label, wanted)
                elif here == place:
                    anchors.meet(Bucket(items.values))
        if anchors:
            yield anchors.result()

    return search


def _each(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def _best(anchors: DataFrame, buckets: DataFrame, n_blocks: int, n_slices: int, same_label: bool, wanted: int) -> DataFrame:
    """(anchor, key, id, score, rank): the ``wanted`` best rows of each band of all ``anchors`` (id, label, vector, bands)."""
    item = F.struct("id", "label", "vector", "bands")
    blocks = anchors.groupBy(F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int").alias("block")).agg(F.collect_list(item).cast(ITEMS).alias("items"))
    dealt = blocks.select("block", _each(n_slices).alias("slice"), F.lit(False).alias("is_bucket"), F.lit(0.0).alias("longest"), "items").union(
        buckets.select(_each(n_blocks), "slice", F.lit(True), "longest", "items")
    )
    streams = dealt.repartition("block", "slice").sortWithinPartitions("block", "slice", "is_bucket", F.desc("longest")).drop("longest")
    found = streams.mapInArrow(_search(same_label, wanted), "anchor long, key long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "key").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= wanted)


def mine_hard_negatives(
    rows: DataFrame,
    anchor: Column,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    band: tuple[int, int] = BAND,
    scale: int = SCALE,
) -> DataFrame:
    """One row per anchor, positive and hard negative: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    The rows for which ``anchor`` holds are anchors. An anchor's positives are
    the rows of its label with the highest inner products; its hard negatives
    for a positive are the highest-scoring rows of other labels within ``band``
    hundredths of the positive's score. Ids are whole numbers.
    """
    given = rows.select(
        rows[id_col].cast("long").alias("id"), rows[label_col].cast("string").alias("label"), F.coalesce(anchor, F.lit(False)).alias("is_anchor"), rows[vector_col].alias("v")
    ).where("id is not null and label is not null and v is not null")
    size = given.agg(F.max(F.size("v"))).first()[0] or 0
    schema = "id long, label string, is_anchor boolean, vector binary, length double"
    vectors = stage(given.mapInArrow(_quantised(scale, size), schema), "quantised-vectors")

    lengths = F.coalesce(F.floor(F.log("length") / np.log(LENGTH_RATIO)), F.lit(-1)).alias("class")
    numbered = vectors.select("*", lengths, F.monotonically_increasing_id().alias("row"))
    classes = numbered.groupBy("class").agg(F.ceil(F.count("*") / BUCKET_ROWS).alias("parts"))
    n_anchors, n_buckets = vectors.where("is_anchor").count(), classes.agg(F.sum("parts")).first()[0] or 1
    n_blocks, n_slices = max(-(-n_anchors // ANCHOR_ROWS), 1), int(np.ceil(np.sqrt(n_buckets)))
    item = F.struct("id", "label", "vector", F.lit(None).cast(BANDS).alias("bands"))
    buckets = stage(
        numbered.join(classes, "class")
        .groupBy("class", F.pmod("row", "parts").alias("part"))
        .agg(F.max("length").alias("longest"), F.collect_list(item).cast(ITEMS).alias("items"))
        .select(F.pmod(F.xxhash64("class", "part"), F.lit(n_slices)).cast("int").alias("slice"), "longest", "items"),
        "length-buckets",
    )

    anchors = vectors.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a")).select("id", "a.*")
    whole = F.array(F.struct(F.lit(0).alias("key"), F.lit(-np.inf).alias("low"), F.lit(np.inf).alias("high")))
    found = stage(_best(anchors.withColumn("bands", whole), buckets, n_blocks, n_slices, True, positives), "positives")
    low, high = F.ceil(band[0] * F.col("score") / 100), F.floor(band[1] * F.col("score") / 100)
    bands = found.where(low <= high).groupBy(F.col("anchor").alias("id")).agg(
        F.collect_list(F.struct(F.col("rank").alias("key"), low.alias("low"), high.alias("high"))).cast(BANDS).alias("bands")
    )
    negative = _best(anchors.join(bands, "id"), buckets, n_blocks, n_slices, False, negatives)
    positive = found.select("anchor", F.col("rank").alias("key"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return negative.join(positive, ["anchor", "key"]).select(
        F.col("anchor").alias("anchor_id"),
        "positive_id",
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
