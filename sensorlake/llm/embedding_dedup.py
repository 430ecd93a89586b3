"""Near-duplicate embeddings by spherical k-means cells and blocked cosine products.

Directions are dealt to the cells of a spherical k-means model, and every cell
to blocks of bounded size. Two vectors of different cells can still be similar,
so all pairs of blocks are met, but of two cells only the vectors close enough
to their common border are compared: the plane between the two centres separates
the cells, and a pair at the threshold cannot be further apart than its angle.
This test is exact, so the cells lose no link. No vector is copied for it: a
task reads the blocks that it compares, by matrix products in double precision.
A pair of blocks returns the number of links of each vector and links that hold
its connected vectors together, never all pairs.

Equal vectors are one class with a count. The centres are fitted on a sample
of about ``SAMPLE`` vectors.

Defined cases: vectors that are null, zero or hold null or non-finite
components link with nothing, and so do vectors of different lengths; of rows
with the same id, each is linked on its own but they share one component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.components import connected_components
from sensorlake.llm.scratch import stage
from sensorlake.operators.pairs import block_pairs

THRESHOLD = 0.95
SAMPLE, CELL_SIZE, MOST_CELLS, ROUNDS = 20_000, 4000, 1024, 12
BLOCK = 4096


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of unit length in double precision from a list column without nulls."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = ROUNDS, seed: int = 3) -> np.ndarray:
    """Centres of unit length; a cell that runs empty keeps its centre."""
    centres = vectors[np.random.default_rng(seed).permutation(len(vectors))[:cells]].copy()
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1)
        centres[norms > 0] = sums[norms > 0] / norms[norms > 0, None]
    return np.unique(centres, axis=0)


def _homes(model):
    """Arrow function: (id, copies, vector) to the same rows with the cell that each vector lives in."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = model.value
        for batch in batches:
            for a in range(0, len(batch), 4096):
                part = batch.slice(a, 4096)
                home = (_matrix(part.column(2)) @ centres.T).argmax(axis=1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(home.astype(np.int32))], ["id", "copies", "vector", "cell"])

    return deal


def _spanning(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of nodes to the first node of their component, given links a-b between positions of ``ids``."""
    label = np.arange(len(ids))
    while len(a):
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            break
    moved = np.flatnonzero(label != np.arange(len(ids)))
    return ids[moved], ids[label[moved]]


def _near_border(vectors: np.ndarray, own: np.ndarray, other: np.ndarray, reach: float) -> np.ndarray:
    """Positions of the vectors of cell ``own`` that can have a similar one in cell ``other``."""
    beyond = vectors @ (own - other) / max(float(np.linalg.norm(own - other)), 1e-12)
    return np.flatnonzero(beyond <= reach + 1e-9)


def _links_between(a: tuple, b: tuple, threshold: float) -> pa.RecordBatch:
    """(a, b, n) for two blocks of (ids, copies, vectors), or for one given twice: n links found for a, or a link a-b with n 0."""
    ids, split = np.concatenate([a[0], b[0]]), 0 if a is b else len(a[0])
    counts, left, right = np.zeros(len(ids), np.int64), [], []
    for k in range(0, len(a[0]), 512):
        similar = a[2][k : k + 512] @ b[2].T >= threshold
        r, m = np.nonzero(similar)
        other = a[0][k + r] != b[0][m]
        r, m = k + r[other], m[other]
        np.add.at(counts, r, b[1][m])
        if split:
            np.add.at(counts, split + m, a[1][r])
        x, y = _spanning(np.arange(len(ids)), r, split + m)
        left.append(x)
        right.append(y)
    x, y = _spanning(ids, np.concatenate(left), np.concatenate(right)) if left else (ids[:0], ids[:0])
    linked = np.flatnonzero(counts)
    columns = np.concatenate([ids[linked], x]), np.concatenate([ids[linked], y]), np.concatenate([counts[linked], np.zeros(len(x), np.int64)])
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "n"])


def _compare(model, reach: float, threshold: float):
    """Arrow function: pairs of blocks to the links between their vectors."""

    def block(records: pa.Array) -> tuple:
        records = records.flatten()
        ids, copies, vectors, cell = records.flatten()
        return ids.to_numpy(), copies.to_numpy(), _matrix(vectors), cell[0].as_py()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = model.value
        for batch in batches:
            for k in range(len(batch)):
                low, left, high, right = (c.slice(k, 1) for c in batch.columns)
                a = block(left)
                if low[0] == high[0]:
                    yield _links_between(a, a, threshold)
                    continue
                b = block(right)
                if a[3] != b[3]:
                    own, other = centres[a[3]], centres[b[3]]
                    near = _near_border(a[2], own, other, reach), _near_border(b[2], other, own, reach)
                    a, b = (tuple(c[at] for c in side[:3]) for side, at in zip((a, b), near, strict=True))
                yield _links_between(a, b, threshold)

    return compare


def near_duplicate_vectors(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = THRESHOLD
) -> DataFrame:
    """One row per row of ``rows``: ``<id_col>, n_links, component_id, kept``; the smallest id of a component is kept."""
    spark = rows.sparkSession
    vector = rows[vector_col]
    if rows.schema[vector_col].dataType.simpleString() != "array<float>":
        vector = vector.cast("array<double>")
    vectors = rows.select(rows[id_col].alias("id"), vector.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    # rows find their class by 128 bits that stand for the vector, which is much longer
    keys = F.xxhash64("vector").alias("key"), F.xxhash64(F.lit(1), "vector").alias("key2")
    keyed = stage(vectors.select("id", F.when(usable, F.col("vector")).alias("vector")).select("*", *keys), "vectors")
    classes = stage(
        keyed.where("vector is not null").groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")).select("*", *keys), "vector-classes"
    )
    found = []
    for width in [r[0] for r in classes.select(F.size("vector")).distinct().collect()]:
        same = classes.where(F.size("vector") == width).select(F.col("first").alias("id"), "copies", "vector")
        found.append(_links(same, threshold))
    none = spark.createDataFrame([], "a long, b long, n long")
    links = none
    for f in found:
        links = links.union(f)
    links = stage(links, "vector-links")
    counts = links.where("n > 0").groupBy("a").agg(F.sum("n").alias("others"))
    class_of = stage(
        classes.join(counts, F.col("first") == F.col("a"), "left").select(
            "key", "key2", "first", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")
        ),
        "class-links",
    )
    placed = stage(
        keyed.where("vector is not null").select("id", "key", "key2").join(class_of, ["key", "key2"]).select("id", "first", "n_links"), "placed"
    )
    copies = placed.where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    components = connected_components(links.where("n = 0").select("a", "b").union(copies))
    everything = placed.select("id", "n_links").union(keyed.where("vector is null").select("id", F.lit(0).cast("long")))
    return everything.join(components, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias(id_col),
        "n_links",
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"),
    )


def _links(classes: DataFrame, threshold: float) -> DataFrame:
    """Link counts and spanning links between different vectors of one length (id, copies, vector)."""
    spark = classes.sparkSession
    n = classes.count()
    share = min(1.0, SAMPLE / n)
    sample = classes.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < F.lit(share * (1 << 20))).select("vector").toArrow()
    sample = sample["vector"].combine_chunks()
    if not len(sample):
        sample = classes.select("vector").limit(1).toArrow()["vector"].combine_chunks()
    sample = sample.chunk(0) if isinstance(sample, pa.ChunkedArray) else sample
    centres = spherical_kmeans(_matrix(sample), int(min(MOST_CELLS, max(1, n // CELL_SIZE))))
    reach = float(np.sqrt(1 - threshold**2))
    model = spark.sparkContext.broadcast(centres)
    row = "id long, copies long, vector " + classes.schema["vector"].dataType.simpleString()
    homes = classes.mapInArrow(_homes(model), f"{row}, cell int")
    homes = stage(homes, "cell-members")
    parts = homes.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    grouped = homes.join(F.broadcast(parts), "cell").groupBy("cell", part.alias("part")).agg(
        F.collect_list(F.struct("id", "copies", "vector", "cell")).alias("records")
    )
    blocks = stage(grouped.select((F.col("cell") * F.lit(1 << 32) + F.col("part")).alias("block"), "records"), "cell-blocks")
    return block_pairs(blocks, blocks.count()).mapInArrow(_compare(model, reach, threshold), "a long, b long, n long")
