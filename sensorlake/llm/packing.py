"""Best-fit packing of tokenised documents into sequences of fixed capacity.

Documents are tokenised, ended with one closing id and cut only where they are
longer than a sequence. Packing then runs in bulk-synchronous steps over
sorted size classes: the longest pieces not yet placed sweep over the gaps in
ascending order, each class of equal pieces taking its successors, the
smallest gaps that hold it. Pieces that want the same gaps are told apart by
their rank within their length, the gaps shrink, and the next step follows.
New sequences open only when no gap is left that fits, so the outcome is that
of best-fit decreasing.

Pieces of one length are interchangeable, so a step needs only how many there
are: at most ``capacity`` counts reach the driver, however large the corpus.
The pieces themselves are ranked and placed on the executors.

Defined cases: a null or empty text is a document of the closing id alone;
repeated rows are packed each on its own; an empty input gives an empty result.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.llm.scratch import small_batches, stage
from sensorlake.llm.text_arrays import text_blocks
from sensorlake.llm.tokens import document_ids, worker_tokenizer

CAPACITY = 4096
CLOSING_ID = 1


def _pieces(tokenizer_json: str, capacity: int, with_ids: bool):
    """Arrow function: (id, text) to the pieces of each document, ranked within task and length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(tokenizer_json)
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for row, raw, offsets in text_blocks(batch.column(1)):
                out: dict[str, list] = {k: [] for k in ("at", "piece", "start", "length", "crc", "rank", "ids")}
                for k, ids in enumerate(document_ids(tokenizer, raw, offsets, CLOSING_ID)):
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        part_ids = ids[start : start + capacity]
                        n = len(part_ids)
                        values = (row + k, piece, start, n, zlib.crc32(part_ids.tobytes()), int(seen[n]))
                        for name, value in zip(out, values, strict=False):
                            out[name].append(value)
                        if with_ids:
                            out["ids"].append(part_ids.astype(np.int32))
                        seen[n] += 1
                columns = [
                    batch.column(0).take(pa.array(out["at"], pa.int64())),
                    pa.array(out["piece"], pa.int32()),
                    pa.array(out["start"], pa.int64()),
                    pa.array(out["length"], pa.int64()),
                    pa.array(out["crc"], pa.int64()),
                    pa.array([part] * len(out["at"]), pa.int32()),
                    pa.array(out["rank"], pa.int64()),
                ]
                names = ["id", "piece", "start", "length", "ids_crc32", "part", "rank"]
                if with_ids:
                    columns.append(pa.array(out["ids"], pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    return cut


def best_fit_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, as rows (length, first rank, first sequence, pieces for each sequence, offset).

    ``counts`` has the number of pieces by length. A row holds for the ranks
    from its first to the next row's; its pieces fill one sequence after another.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # size to ranges (first sequence, number of sequences)
    sizes: list[int] = []  # ascending
    opened, plan = 0, []

    def leave(size: int, first: int, number: int) -> None:
        if size and number:
            if size not in gaps:
                gaps[size] = []
                bisect.insort(sizes, size)
            gaps[size].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at < len(sizes):
                size = sizes[at]
                first, number = gaps[size].pop()
                if not gaps[size]:
                    del gaps[size]
                    sizes.pop(at)
            else:
                size, first, number = capacity, opened, -(-left // (capacity // length))
                opened += number
            each = size // length
            plan.append((length, rank, first, each, capacity - size))
            full = min(number, left // each)
            placed = full * each
            leave(size - each * length, first, full)
            if full < number:
                if extra := left - placed:
                    leave(size - extra * length, first + full, 1)
                    full, placed = full + 1, left
                leave(size, first + full, number - full)
            rank, left = rank + placed, left - placed
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def _place(plan):
    """Arrow function: replaces ``rank`` by the sequence and offset that the broadcast ``plan`` has for it."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = plan.value
        key = (steps[:, 0] << 48) + steps[:, 1]
        for batch in batches:
            length, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "rank"))
            _, first_rank, first, each, offset = steps[np.searchsorted(key, (length << 48) + rank, "right") - 1].T
            nth = rank - first_rank
            kept = [k for k, c in enumerate(batch.schema.names) if c != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in kept), pa.array(first + nth // each), pa.array(offset + nth % each * length)],
                [*(batch.schema.names[k] for k in kept), "sequence_id", "offset"],
            )

    return place


def pack_documents(
    docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY, with_ids: bool = True, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece: ``<id_col>, piece, start, length, ids_crc32[, ids], sequence_id, offset``.

    ``tokenizer_json`` is the content of a ``tokenizers`` file whose tokens
    never span white space. Sequences are filled without gaps from offset 0.
    """
    spark = docs.sparkSession
    small_batches(spark)
    fields = [
        T.StructField("id", docs.schema[id_col].dataType),
        *(T.StructField(c, T.IntegerType() if c in ("piece", "part") else T.LongType()) for c in ("piece", "start", "length", "ids_crc32", "part", "rank")),
        *([T.StructField("ids", T.ArrayType(T.IntegerType()))] if with_ids else []),
    ]
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    pieces = stage(rows.mapInArrow(_pieces(tokenizer_json, capacity, with_ids), T.StructType(fields)), "pieces")
    by_part = stage(pieces.groupBy("part", "length").count(), "piece-counts")
    counts = {r.length: r.n for r in by_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = spark.sparkContext.broadcast(best_fit_plan(counts, capacity))
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    ranked = pieces.join(by_part.select("part", "length", before.alias("before")), ["part", "length"])
    columns = ["id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    ranked = ranked.select(*columns, (F.col("rank") + F.col("before")).alias("rank"))
    schema = T.StructType(
        [*(f for f in ranked.schema.fields if f.name != "rank"), T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    )
    return ranked.mapInArrow(_place(plan), schema).withColumnRenamed("id", id_col)
