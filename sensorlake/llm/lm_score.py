"""Scoring texts with a language model: prediction by partial matching over bytes.

The model is a trie of byte contexts up to ``ORDER`` bytes long, counted over
all training texts. A symbol is coded in the longest context that has it;
where a context lacks it, an escape is coded (half a count for each different
symbol seen) and the next shorter context follows, without the symbols
already ruled out. A shorter context counts a symbol once for each longer
context that met it. As the symbols seen after a context were also seen after
its suffixes, what is ruled out depends on the context alone, so every
probability and escape can be computed ahead.

Contexts of up to ``SHORT`` bytes are few, whatever the texts, and are
broadcast.

Longer contexts grow with the training texts and stay distributed. Texts are
dealt to blocks of about ``BLOCK_BYTES``. Each block lists its different
(context, symbol) leaves, with their counts in training texts, dealt to parts
by how the contexts end. A part has all it needs to compute the probabilities
of its leaves, and sends each list back to its block with them. Lists travel
sorted and compressed, at a few bytes for each leaf.

A text is coded as its words, A-Z in lower case, with one space between and a
line feed at the end. Beside the score stands a word-unigram baseline. Words
with at least one in ``FREQUENT`` of the training tokens, hence no more than
``FREQUENT`` words, are broadcast; the counts of rarer ones are joined.

Defined cases: a null or empty text is the end alone; without training texts
all bytes are equally likely; repeated rows are scored each on its own.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.llm.scratch import stage
from sensorlake.llm.text_arrays import LOWER, mix, text_blocks, words

ORDER, SHORT, DENSE, SYMBOLS = 5, 2, 1, 256
BLOCK_BYTES = 8 << 20
FLUSH_ROWS = 1 << 21
PART_BYTES = 32 << 20  # of text for each part of the leaves
FREQUENT = 200_000
END = 0x0A
WORD, TEXT = 0, 1


def coded_text(text: Column) -> Column:
    """The words with one space between and a line feed at the end."""
    return F.concat(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")), F.lit("\n"))


def _contexts(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte the number of its (context, symbol) leaf; a text begins after line feeds."""
    coded = LOWER[raw].astype(np.int64)
    out = coded.copy()
    for k in range(1, ORDER + 1):
        before = np.full(len(coded), END, np.int64)
        before[k:] = coded[:-k] if k < len(coded) else before[k:]
        begins = offsets[:-1]
        for j in range(k):
            at = begins + j
            before[at[at < offsets[1:]]] = END
        out += before * SYMBOLS**k
    return out


def _add(total: dict[int, np.ndarray], kind: int, keys: np.ndarray, counts: np.ndarray) -> None:
    """Merge counted keys into the sorted (keys, counts) kept for a kind."""
    if kind in total:
        keys, counts = np.concatenate([total[kind][0], keys]), np.concatenate([total[kind][1], counts])
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    fresh = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    total[kind] = (keys[fresh], np.add.reduceat(counts, fresh) if len(fresh) else counts)


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, counts = np.unique(keys, return_counts=True)
    return found.astype(np.int64) if found.dtype != np.uint64 else found.view(np.int64), counts


def _dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, text) to (block, rows, ends, text): chunks of texts, one after another and compressed, with the end of each."""
    block, filled = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        for row, raw, offsets in text_blocks(batch.column(1)):
            if filled and filled + len(raw) > BLOCK_BYTES:
                block, filled = block + 1, 0
            filled += len(raw)
            whole = pa.array([0, len(offsets) - 1], pa.int32())
            columns = [
                pa.array([block]),
                pa.ListArray.from_arrays(whole, batch.column(0).slice(row, len(offsets) - 1)),
                pa.ListArray.from_arrays(whole, pa.array(offsets[1:])),
                pa.array([pa.compress(raw.tobytes(), "zstd", asbytes=True)]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["block", "rows", "ends", "text"])


def _chunks(table: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """(block, rows, which of them are learned from, bytes, offsets) of each chunk from :func:`_dealt`."""
    for block, rows, ends, text in zip(*(table[c] for c in ("block", "rows", "ends", "text")), strict=True):
        offsets = np.concatenate([[0], ends.values.to_numpy()])
        raw = np.frombuffer(pa.decompress(text.as_py(), int(offsets[-1]), "zstd", asbytes=True), np.uint8)
        learned = rows.values.field("learned").fill_null(False).to_numpy(zero_copy_only=False)
        yield block.as_py(), rows.values, learned, raw, offsets


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks to (kind, key, n) with the counts of words and texts of a task, from the texts to learn from."""

    def emit(total: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for kind, (keys, counts) in total.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys), pa.array(counts)], ["kind", "key", "n"])

    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for _, _, learned, raw, offsets in _chunks(batch):
            found, counts = words(raw, offsets)
            _add(total, WORD, *_counted(found[np.repeat(learned, counts)]))
            if learned.any():
                _add(total, TEXT, np.zeros(1, np.int64), np.array([learned.sum()]))
            if len(total[WORD][0]) > FLUSH_ROWS:
                yield from emit(total)
                total = {}
    yield from emit(total)


def packed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, all first bytes before all second ones."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, size: int, kind: type) -> np.ndarray:
    """The ``size`` numbers in :func:`packed` bytes."""
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size * width, "zstd", asbytes=True), np.uint8).reshape(width, size)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


LISTS = "block long, part int, size long, keys binary, n binary"


def _lists(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(block, part, sorted keys, counts) of each row of LISTS."""
    for block, part, size, keys, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
        yield block, part, np.cumsum(unpacked(keys, size, np.int64)), unpacked(n, size, np.int64)


def _list_leaves(parts: int):
    """Arrow function: chunks to LISTS, the leaves of each block and their counts in training texts."""

    def emit(total: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for block, (keys, counts) in total.items():
            end = (keys // SYMBOLS % SYMBOLS ** (SHORT + 1)).astype(np.uint64)
            part = (mix(end) % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            found, first = np.unique(part[order], return_index=True)
            rows = [(keys[own], counts[own]) for own in np.split(order, first[1:])] if len(found) else []
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(found), block)),
                    pa.array(found),
                    pa.array([len(k) for k, _ in rows], pa.int64()),
                    pa.array([packed(np.diff(k, prepend=0)) for k, _ in rows], pa.binary()),
                    pa.array([packed(n.astype(np.int64)) for _, n in rows], pa.binary()),
                ],
                ["block", "part", "size", "keys", "n"],
            )

    return functools.partial(_leaves_of_blocks, emit)


def _leaves_of_blocks(emit, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collects the counted leaves of each block and hands them to ``emit``."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, _, learned, raw, offsets in _chunks(batch):
            if total and (block not in total or len(total[block][0]) > FLUSH_ROWS):
                yield from emit(total)
                total = {}
            keys = _contexts(raw, offsets)
            taught = np.repeat(learned, np.diff(offsets))
            for some, weight in ((keys[taught], 1), (keys[~taught], 0)):
                found, n = _counted(some)
                _add(total, block, found, n * weight)
    yield from emit(total)


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """LISTS to the different endings, with the symbol, of contexts in training texts."""
    for batch in batches:
        for _, _, keys, n in _lists(batch):
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(keys[n > 0] % SYMBOLS ** (SHORT + 2)))], ["key"])


def log_table(leaves: np.ndarray) -> np.ndarray:
    """log10 probability of each symbol after each context of ``DENSE`` symbols, from the counts of those leaves."""
    counts = leaves.reshape([SYMBOLS] * (DENSE + 1))
    shorter = [counts]
    for _ in range(DENSE):
        shorter.append((shorter[-1] > 0).sum(axis=0))
    out = np.empty(counts.shape, np.float32)
    for first in range(SYMBOLS):  # one slice of contexts at a time bounds the memory
        shape = counts.shape[1:]
        chance, mass, ruled_out = np.zeros(shape), np.ones((*shape[:-1], 1)), np.zeros(shape, bool)
        for level in [counts[first], *shorter[1:]]:
            here = np.where(ruled_out, 0, np.broadcast_to(level, shape))
            seen = here > 0
            total, different = here.sum(axis=-1, keepdims=True), seen.sum(axis=-1, keepdims=True)
            ruled_out |= seen
            held_back = np.where(ruled_out.all(axis=-1, keepdims=True), 0.0, 0.5)
            chance += mass * np.where(seen, here - held_back, 0) / np.maximum(total, 1)
            mass = np.where(total > 0, mass * held_back * different / np.maximum(total, 1), mass)
        left = (~ruled_out).sum(axis=-1, keepdims=True)
        chance = np.where(ruled_out, chance, mass / np.maximum(left, 1))
        out[first] = np.log10(np.maximum(chance, 1e-30))
    return out.ravel()


def _groups(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)


class ByteTable:
    """log10 probabilities of symbols after contexts of up to ``DENSE`` symbols."""

    longest = DENSE

    def __init__(self, leaves: np.ndarray, counts: np.ndarray):
        dense = np.zeros(SYMBOLS ** (DENSE + 1), np.int64)
        dense[leaves] = counts
        self.table = log_table(dense)

    def log_chance(self, codes: np.ndarray) -> np.ndarray:
        return self.table[codes % SYMBOLS ** (DENSE + 1)]


def _shorter(leaves: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The leaves of contexts one symbol shorter than ``length``, with the number of longer contexts that met each."""
    return np.unique(leaves % SYMBOLS**length, return_counts=True)


class ByteTrie:
    """log10 probabilities of symbols from the counted leaves (context and symbol as digits to base ``SYMBOLS``).

    ``leaves`` are sorted, with contexts of ``longest`` symbols. ``base`` knows
    the shortest contexts. Of the ends of contexts one symbol longer than
    those, a trie has all leaves or none.
    """

    def __init__(self, leaves: np.ndarray, counts: np.ndarray, longest: int, base: ByteTable | ByteTrie):
        self.longest, self.base = longest, base
        levels = []
        for length in range(longest, base.longest, -1):
            levels.append((length, leaves, counts))
            leaves, counts = _shorter(leaves, length)
        self.levels: list[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        for length, leaves, counts in reversed(levels):
            first = _groups(leaves // SYMBOLS)
            which = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(leaves))))
            total = np.bincount(which, counts, len(first))
            different = np.bincount(which, minlength=len(first))
            below = np.bincount(which, 10.0 ** self.log_chance(leaves % SYMBOLS**length), len(first))
            escape = 0.5 * different / np.maximum(total, 1) / np.maximum(1 - below, 1e-9)
            logs = np.log10((counts - 0.5) / total[which])
            self.levels.insert(0, (length, leaves, logs.astype(np.float32), leaves[first] // SYMBOLS, np.log10(escape).astype(np.float32)))

    def log_chance(self, codes: np.ndarray) -> np.ndarray:
        """For each context and symbol: from the longest context that has the symbol, after the escapes from longer ones."""
        out, open_ = np.zeros(len(codes)), np.arange(len(codes))
        for length, leaves, logs, contexts, escapes in self.levels:
            if not len(leaves):
                continue
            here = codes[open_] % SYMBOLS ** (length + 1)
            at = np.minimum(np.searchsorted(leaves, here), len(leaves) - 1)
            hit = leaves[at] == here
            out[open_[hit]] += logs[at[hit]]
            open_, here = open_[~hit], here[~hit] // SYMBOLS
            at = np.minimum(np.searchsorted(contexts, here), len(contexts) - 1)
            known = contexts[at] == here
            out[open_[known]] += escapes[at[known]]
        out[open_] += self.base.log_chance(codes[open_])
        return out


def _leaf_logs(short):
    """Arrow function: LISTS sorted by part to (block, size, keys, logs), with the log10 probability of each leaf."""

    def logs(held: list[tuple[int, int, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        keys, which = np.unique(np.concatenate([k for _, _, k, _ in held]), return_inverse=True)
        counts = np.bincount(which, np.concatenate([n for *_, n in held]), len(keys)).astype(np.int64)
        trie = ByteTrie(keys[counts > 0], counts[counts > 0], ORDER, short.value)
        chance = trie.log_chance(keys).astype(np.float32)
        first = 0
        for block, _, own, _ in held:
            found = chance[which[first : first + len(own)]]
            first += len(own)
            row = [block], [len(own)], [packed(np.diff(own, prepend=0))], [packed(found)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in row], ["block", "size", "keys", "logs"])

    def whole_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, np.ndarray, np.ndarray]] = []
        for batch in batches:
            for row in _lists(batch):
                if held and held[0][1] != row[1]:
                    yield from logs(held)
                    held = []
                held.append(row)
        if held:
            yield from logs(held)

    return whole_parts


def _score(model):
    """Arrow function: the texts of a block and its leaves to the sums of each text and the hashes of its rare words."""

    def score(texts: pa.Table, leaves: pa.Table) -> pa.Table:
        keys, logs = model.value
        lists = [leaves[c].to_pylist() for c in ("size", "keys", "logs")]
        listed = np.concatenate([np.cumsum(unpacked(k, size, np.int64)) for size, k, _ in zip(*lists, strict=True)])
        leaf_logs = np.concatenate([unpacked(found, size, np.float32) for size, _, found in zip(*lists, strict=True)])
        order = np.argsort(listed)
        listed, leaf_logs = listed[order], leaf_logs[order].astype(np.float64)
        out = []
        for _, rows, _, raw, offsets in _chunks(texts):
            chance = leaf_logs[np.searchsorted(listed, _contexts(raw, offsets))]
            found, counts = words(raw, offsets)
            found = found.view(np.int64)
            at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
            frequent = keys[at] == found
            ends = np.concatenate([[0], np.cumsum(counts)])
            before = lambda values: np.concatenate([[0], np.cumsum(values)])[ends]
            rare = before(~frequent)
            out.append(
                pa.RecordBatch.from_arrays(
                    [
                        rows,
                        pa.array(counts),
                        pa.array(np.diff(before(frequent))),
                        pa.array(np.diff(before(np.where(frequent, logs[at], 0.0)))),
                        pa.array(np.add.reduceat(chance, offsets[:-1])),
                        pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(found[~frequent])),
                    ],
                    ["row", "words", "known", "base", "score", "rare"],
                )
            )
        return pa.Table.from_batches(out)

    return score


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row of ``docs`` with a model of the rows for which ``learn`` holds.

    Returns ``<id_col>, learned, n_tokens, n_known, train_tokens, base_score,
    score``; tokens are the words and one end for each text.
    """
    spark = docs.sparkSession
    row = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("learned", T.BooleanType())])
    dealt = T.StructType(
        [T.StructField("block", T.LongType()), T.StructField("rows", T.ArrayType(row))]
        + [T.StructField("ends", T.ArrayType(T.LongType())), T.StructField("text", T.BinaryType())]
    )
    texts = docs.select(F.struct(docs[id_col].alias("id"), learn.alias("learned")).alias("row"), coded_text(docs[text_col]).alias("text"))
    texts = stage(texts.mapInArrow(_dealt, dealt), "lm-texts")
    counted = texts.mapInArrow(_count_words, "kind int, key long, n long")
    counts = stage(counted.groupBy("kind", "key").agg(F.sum("n").alias("n")), "lm-counts")
    size = counts.where(F.col("kind") == WORD).agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    n_texts = (counts.where(F.col("kind") == TEXT).agg(F.sum("n")).first()[0]) or 0
    tokens, vocabulary = (size.n or 0) + n_texts, size.v + (n_texts > 0)
    whole = tokens + 0.5 * (vocabulary + 1)

    parts = -(-(texts.agg(F.sum(F.array_max("ends"))).first()[0] or 1) // PART_BYTES)
    leaves = stage(texts.mapInArrow(_list_leaves(parts), LISTS), "lm-leaves")
    nearest = SYMBOLS ** (SHORT + 1)
    met = leaves.mapInArrow(_met, "key long").distinct()
    met = met.groupBy((F.col("key") % nearest).alias("key")).count().orderBy("key").toArrow()
    met = met["key"].to_numpy(), met["count"].to_numpy()
    short = spark.sparkContext.broadcast(ByteTrie(*met, SHORT, ByteTable(*_shorter(met[0], SHORT))))
    dealt_leaves = leaves.repartition(parts, "part").sortWithinPartitions("part")
    leaf_logs = dealt_leaves.mapInArrow(_leaf_logs(short), "block long, size long, keys binary, logs binary")
    frequent = counts.where((F.col("kind") == WORD) & (F.col("n") * FREQUENT >= tokens)).select("key", "n").orderBy("key").toArrow()
    keys, n = (np.append(frequent[c].to_numpy(), last) for c, last in (("key", np.iinfo(np.int64).max), ("n", 0)))
    model = spark.sparkContext.broadcast((keys, np.log10((n + 0.5) / whole)))

    schema = T.StructType(
        [T.StructField("row", T.LongType()), T.StructField("words", T.LongType()), T.StructField("known", T.LongType())]
        + [T.StructField("base", T.DoubleType()), T.StructField("score", T.DoubleType()), T.StructField("rare", T.ArrayType(T.LongType()))]
    )
    schema["row"].dataType = row
    scored = stage(
        texts.groupBy("block")
        .cogroup(leaf_logs.groupBy("block"))
        .applyInArrow(_score(model), schema)
        .withColumn("place", F.monotonically_increasing_id()),
        "scored",
    )
    rare_log = F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(whole))
    rare = (
        scored.select("place", F.explode("rare").alias("key"))
        .join(counts.where((F.col("kind") == WORD) & (F.col("n") * FREQUENT < tokens)).select("key", "n"), "key", "left")
        .groupBy("place")
        .agg(F.sum(rare_log).alias("rare_base"), F.count("n").alias("rare_known"))
    )
    end = float(np.log10((n_texts + 0.5) / whole))
    return scored.join(rare, "place", "left").select(
        F.col("row.id").alias(id_col),
        F.col("row.learned").alias("learned"),
        (F.col("words") + 1).alias("n_tokens"),
        (F.col("known") + F.coalesce("rare_known", F.lit(0)) + int(n_texts > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) + end).alias("base_score"),
        "score",
    )
