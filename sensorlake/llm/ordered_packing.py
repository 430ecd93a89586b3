"""Packing that keeps documents in their order, by dynamic programming.

The documents of a task form one stream of tokens. It is cut into windows of
at most ``capacity`` tokens so that the padding of all windows plus a penalty
for every cut inside a document is least. A window is padded to ``capacity``,
unless its length is a power of two, which needs none.

Cuts may fall at the end of a document (free), at the end of a sentence, and
in long sentences after every few tokens. The best plan up to a place follows
from the best plans up to the places within reach before it. Padding falls by
one with each token that a window holds, so the best of those is the head of a
monotone queue; the at most twelve windows of a power of two are tried beside it.

Each task packs its own stretch of the table in blocks of a few megabytes, so
memory is bounded, nothing is shuffled, and neighbours stay neighbours. The
last window of a block may be cut anywhere, which leaves hardly any padding.

Defined cases: a null or empty text is a document of the closing id alone;
repeated rows are packed each on its own; an empty input gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sensorlake.llm.text_arrays import text_blocks
from sensorlake.llm.tokens import worker_tokenizer

CAPACITY = 2048
CLOSING_ID = 1
#: What a cut costs, in tokens of padding.
SENTENCE_CUT, INNER_CUT = 16, 64
LONG_SENTENCE, INNER_STEP = 256, 16
BLOCK_BYTES = 1 << 22
ENDS_SENTENCE = np.isin(np.arange(256), [ord(c) for c in ".!?"])
NEWLINE = ord("\n")


def best_cuts(places: np.ndarray, penalties: np.ndarray, capacity: int) -> np.ndarray:
    """The places to cut at, first and last included, for the least padding plus penalties.

    ``places`` ascend and lie at most ``capacity`` apart.
    """
    exact: list[list[int]] = [[] for _ in places]  # earlier places at the distance of a power of two
    width = 1
    while width <= capacity:
        before = np.searchsorted(places, places - width)
        for i in np.flatnonzero(places[before] == places - width):
            exact[i].append(int(before[i]))
        width *= 2
    at, penalty = places.tolist(), penalties.tolist()
    cost, came_from = [0] * len(at), [0] * len(at)
    queue, head = [0], 0  # places within reach; cost plus place ascends
    rank = [0] * len(at)
    rank[0] = at[0]
    for i in range(1, len(at)):
        here = at[i]
        while at[queue[head]] < here - capacity:
            head += 1
        j = queue[head]
        best = rank[j] + capacity - here
        for k in exact[i]:
            if cost[k] < best:
                best, j = cost[k], k
        cost[i], came_from[i] = best + penalty[i], j
        value = rank[i] = best + penalty[i] + here
        while len(queue) > head and rank[queue[-1]] >= value:
            queue.pop()
        queue.append(i)
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(came_from[cuts[-1]])
    return places[cuts[::-1]]


def possible_cuts(doc_ends: np.ndarray, sentence_ends: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, penalties) where the token stream may be cut; ``sentence_ends`` lie inside documents."""
    total = doc_ends[-1]
    whole = np.unique(np.concatenate([[0], doc_ends, sentence_ends]))
    long = np.flatnonzero(np.diff(whole) > min(LONG_SENTENCE, capacity))
    step = min(INNER_STEP, capacity)
    inner = [np.arange(whole[k] + step, whole[k + 1], step) for k in long]
    places = np.unique(np.concatenate([whole, *inner, np.arange(max(total - capacity, 0), total)]))
    penalties = np.full(len(places), INNER_CUT)
    penalties[np.searchsorted(places, sentence_ends)] = SENTENCE_CUT
    penalties[np.searchsorted(places, doc_ends)] = 0
    return places, penalties


def _ordered_pieces(tokenizer_json: str, capacity: int, with_ids: bool):
    """Arrow function: (id, text) to the pieces of each document, placed in sequences."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(tokenizer_json)
        next_sequence = TaskContext.get().partitionId() << 33
        for batch in batches:
            for row, raw, offsets in text_blocks(batch.column(1), BLOCK_BYTES, len(batch)):
                ids, sizes, ends, counts = tokenizer.encode(raw, offsets)
                after_word = np.cumsum(sizes)
                last_words = np.cumsum(counts)
                doc_of_word = np.repeat(np.arange(len(counts)), counts)
                doc_ends = np.concatenate([[0], after_word])[last_words] + np.arange(1, len(counts) + 1)
                stream = np.insert(ids, doc_ends - np.arange(1, len(counts) + 1), np.uint32(CLOSING_ID)).astype("<u4")
                following = raw[np.minimum(ends, len(raw) - 1)]
                stops = ENDS_SENTENCE[raw[ends - 1]] | (following == NEWLINE)
                places, penalties = possible_cuts(doc_ends, (after_word + doc_of_word)[stops & (sizes > 0)], capacity)
                cuts = best_cuts(places, penalties, capacity)
                doc_starts = np.concatenate([[0], doc_ends[:-1]])
                piece_ends = np.unique(np.concatenate([cuts[1:], doc_ends]))
                begins = np.concatenate([[0], piece_ends[:-1]])
                doc = np.searchsorted(doc_ends, begins, "right")
                window = np.searchsorted(cuts, begins, "right") - 1
                spans = list(zip(begins.tolist(), piece_ends.tolist(), strict=True))
                columns = [
                    batch.column(0).take(pa.array(row + doc)),
                    pa.array(begins - doc_starts[doc]),
                    pa.array(piece_ends - begins),
                    pa.array([zlib.crc32(stream[a:b]) for a, b in spans], pa.int64()),
                    pa.array((doc_ends - doc_starts)[doc]),
                    pa.array(next_sequence + window),
                    pa.array(begins - cuts[window]),
                ]
                names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
                if with_ids:
                    bounds = pa.array(np.append(begins, piece_ends[-1]), pa.int32())
                    columns.append(pa.ListArray.from_arrays(bounds, pa.array(stream.view(np.int32))))
                    names.append("ids")
                next_sequence += len(cuts) - 1
                yield pa.RecordBatch.from_arrays(columns, names)

    return pack


def pack_in_order(
    docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY, with_ids: bool = True, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece: ``<id_col>, start, length, ids_crc32, doc_tokens, sequence_id, offset[, ids]``.

    ``tokenizer_json`` is the content of a ``tokenizers`` file whose tokens
    never span white space. Sequences follow the order of the rows in
    each partition of ``docs`` and are filled without gaps from offset 0.
    """
    longs = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    schema = T.StructType(
        [T.StructField("id", docs.schema[id_col].dataType), *(T.StructField(c, T.LongType()) for c in longs)]
        + ([T.StructField("ids", T.ArrayType(T.IntegerType()))] if with_ids else [])
    )
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    return rows.mapInArrow(_ordered_pieces(tokenizer_json, capacity, with_ids), schema).withColumnRenamed("id", id_col)
