"""Removing long passages that repeat anywhere in the corpus, with suffix arrays.

Every string of ``LENGTH`` bytes is assigned to an anchor inside it: the
``GRAM``-byte piece with the smallest hash, the leftmost of equals. Equal
strings have equal anchors, so the strings of a document fall into short
stretches, one for each anchor, and a repeat can only be found among the
stretches of one anchor. Stretches with an anchor of their own are unique and
go no further. The others are grouped; equal stretches count as one with a
number of copies, and each different one is sent once to the shard of its
anchor. There a suffix array by induced sorting puts equal strings side by
side. The runs found repeated are then cut out of every document that has them.

A passage that very many documents share in different surroundings has more
different stretches than one shard takes. The strings of such an anchor are
dealt out anew: first by the half of the string in which the anchor lies, then
by quarters and so on, each time with the bytes that all strings of the part
have in common. Equal strings stay together; stretches that agree in their part
become one, and those alone in theirs go.

Defined cases: a null text is empty; texts under ``LENGTH`` bytes are kept
whole; rows alike in id and text get the same result, and repeat each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.llm.exact_dedup import filter_size, probe, slot_filter
from sensorlake.llm.scratch import stage
from sensorlake.llm.suffix_arrays import common_prefixes, suffix_array
from sensorlake.llm.text_arrays import BASE, BYTE_VALUE, mix, text_blocks

LENGTH, GRAM = 200, 64
SHARD_BYTES = 1 << 21
LOW = np.uint64(0xFFFFFFFF)


def _gram_hashes(raw: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes (a power of two) from each position on."""
    out, size = BYTE_VALUE[raw], 1
    while size < GRAM:
        out = out[:-size] * BASE + out[size:]
        out ^= out >> np.uint64(29)
        size *= 2
    return mix(out)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def stretches(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, start in it, number of strings, anchor hash, content hash) of the stretches of all texts."""
    if len(raw) < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    hashes = _gram_hashes(raw)
    least = _sliding_least((hashes & ~LOW) | np.arange(len(hashes), dtype=np.uint64), LENGTH - GRAM + 1)
    anchor = (least & LOW).astype(np.int64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = owner[: len(anchor)] == owner[LENGTH - 1 :]
    begins = inside.copy()
    begins[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1] | (owner[1 : len(anchor)] != owner[: len(anchor) - 1])
    first = np.flatnonzero(begins)
    number = np.add.reduceat(inside.astype(np.int64), first) if len(first) else first
    content = number.astype(np.uint64)
    for k in range(0, 2 * LENGTH, GRAM):
        content = mix(content * BASE + hashes[np.minimum(first + k, first + number - 1 + LENGTH - GRAM)])
    return owner[first], first - offsets[owner[first]], number, hashes[anchor[first]], content


def _find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, text) to (key, start, strings, anchor, content)."""
    for batch in batches:
        for row, raw, offsets in text_blocks(batch.column(1)):
            text, start, number, anchor, content = stretches(raw, offsets)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(text + row)),
                    pa.array(start.astype(np.int32)),
                    pa.array(number.astype(np.int32)),
                    pa.array(anchor.view(np.int64)),
                    pa.array(content.view(np.int64)),
                ],
                ["key", "start", "strings", "anchor", "content"],
            )


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, stretches to take from it) to a row with the bytes of each stretch."""
    for batch in batches:
        for text, wanted in zip(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_pylist(), strict=True):
            data = [text[w["start"] : w["start"] + w["strings"] + LENGTH - 1] for w in wanted]
            columns = [[w[c] for w in wanted] for c in ("anchor", "content", "copies")]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns), pa.array(data, pa.binary())], ["anchor", "content", "copies", "data"]
            )


def repeated_runs(pieces: list[bytes], copies: np.ndarray) -> list[list[tuple[int, int]]]:
    """For each piece the runs (start, end) covered by strings that also start elsewhere in the pieces or their copies."""
    sizes = np.array([len(p) for p in pieces])
    text = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)
    ends = np.cumsum(sizes + 1) - 1
    symbols = text.astype(np.int16) + 1
    symbols[ends] = 0
    number = np.repeat(np.arange(len(pieces)), sizes + 1)
    usable = np.arange(len(text)) + LENGTH <= ends[number]
    found = common_prefixes(text, suffix_array(symbols, LENGTH), usable, LENGTH)
    found |= usable & (copies > 1)[number]
    edge = np.diff(found.astype(np.int8), prepend=0, append=0)
    first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    out: list[list[tuple[int, int]]] = [[] for _ in pieces]
    for a, b in zip(first.tolist(), last.tolist(), strict=True):
        begin = int(ends[number[a]] - sizes[number[a]])
        out[number[a]].append((a - begin, b - 1 + LENGTH - begin))
    return out


def _sort_shard(table: pa.Table) -> pa.Table:
    """(shard, anchor, content, copies, data) of one shard to (anchor, content, runs)."""
    runs = repeated_runs(table["data"].to_pylist(), table["copies"].to_numpy())
    pairs = [[{"a": a, "b": b} for a, b in r] for r in runs]
    kept = pa.array([bool(r) for r in runs])
    kind = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())]))
    return pa.table({"anchor": table["anchor"], "content": table["content"], "runs": pa.array(pairs, kind)}).filter(kept)


def _halve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces to those of their strings with the anchor ``low`` to ``middle`` bytes in, and from there to ``high``."""
    names = ("whole_anchor", "whole_content", "shift", "anchor", "content", "copies", "low", "high", "data")
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            data, middle = r["data"], (r["low"] + r["high"]) // 2
            place = int(np.argmin(_gram_hashes(np.frombuffer(data, np.uint8, LENGTH)) >> np.uint64(32)))
            for low, high in ((r["low"], middle), (middle, r["high"])):
                first, last = max(0, place - high + 1), min(len(data) - LENGTH, place - low)
                if first > last:
                    continue
                part, shared = data[first : last + LENGTH], data[place - low : place + LENGTH + 1 - high]
                anchor = hashlib.blake2b(shared, digest_size=8, salt=f"{low},{high}".encode()).digest()
                content = hashlib.blake2b(part, digest_size=8).digest()
                keys = (int.from_bytes(h, "little", signed=True) for h in (anchor, content))
                rows.append((r["anchor"], r["content"], first, *keys, r["copies"], low, high, part))
        kinds = [pa.int64(), pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int32(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], names)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text, runs) to (id, bytes, removed, spans, kept text)."""
    for batch in batches:
        rows = []
        for text, runs in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist(), strict=True):
            kept, removed, spans, end = [], 0, 0, 0
            for a, b in sorted((r["a"], r["b"]) for r in runs):
                if a > end or not spans:
                    kept.append(text[end:a])
                    spans += 1
                    end = a
                removed += max(0, b - end)
                end = max(end, b)
            rows.append((len(text), removed, spans, hashlib.sha256(b"".join([*kept, text[end:]])).hexdigest()))
        columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.string()))]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def _runs_of_pieces(pieces: DataFrame) -> DataFrame:
    """(anchor, content, runs) for the pieces with repeated strings; anchors too large for a shard are halved first."""
    sizes = pieces.groupBy("anchor").agg(F.sum(F.length("data")).alias("size"), F.count("*").alias("n"))
    large = stage(sizes.where((F.col("size") > SHARD_BYTES) & (F.col("n") > 1)).select("anchor"), "large-anchors")
    some_large = not large.isEmpty()
    small = pieces.join(large, "anchor", "left_anti") if some_large else pieces
    shards = int((small.agg(F.sum(F.length("data"))).first()[0] or 0) // SHARD_BYTES + 1)
    runs = stage(
        small.select("anchor", "content", "copies", "data", F.pmod("anchor", F.lit(shards)).alias("shard"))
        .groupBy("shard")
        .applyInArrow(lambda table: _sort_shard(table), "anchor long, content long, runs array<struct<a:int,b:int>>"),
        "repeated-runs",
    )
    if not some_large:
        return runs
    halves = stage(
        pieces.join(large, "anchor", "left_semi")
        .select("anchor", "content", "copies", "low", "high", "data")
        .mapInArrow(
            _halve,
            "whole_anchor long, whole_content long, shift int, anchor long, content long, copies long, low int, high int, data binary",
        ),
        "halves",
    )
    together = halves.groupBy("anchor").agg(F.sum("copies").alias("n")).where("n > 1").select("anchor")
    different = halves.groupBy("anchor", "content").agg(
        F.sum("copies").alias("copies"), *[F.first(c).alias(c) for c in ("data", "low", "high")]
    )
    found = _runs_of_pieces(stage(different.join(together, "anchor", "left_semi"), "half-pieces"))
    moved = F.transform("runs", lambda r: F.struct((r["a"] + F.col("shift")).alias("a"), (r["b"] + F.col("shift")).alias("b")))
    back = halves.join(found, ["anchor", "content"]).select("whole_anchor", "whole_content", moved.alias("runs"))
    whole = back.groupBy(F.col("whole_anchor").alias("anchor"), F.col("whole_content").alias("content"))
    return runs.unionByName(whole.agg(F.flatten(F.collect_list("runs")).alias("runs")))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(key, runs) for each row of ``docs`` (key, text) with repeated passages: the byte runs to remove, some overlapping."""
    found = stage(docs.mapInArrow(_find_stretches, "key long, start int, strings int, anchor long, content long"), "stretches")
    shared = stage(found.groupBy("anchor").count().where("count > 1").select("anchor"), "shared-anchors")
    slots = filter_size(shared.count())
    candidates = stage(probe(found, "anchor", slot_filter(shared, slots), slots, "shared").where("shared").drop("shared"), "candidates")
    different = candidates.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "start", "strings")).alias("at")
    )
    wanted = stage(
        different.groupBy(F.col("at.key").alias("key")).agg(
            F.collect_list(F.struct("anchor", "content", "copies", "at.start", "at.strings")).alias("wanted")
        ),
        "wanted-stretches",
    )
    slots = filter_size(wanted.count())
    holders = probe(docs, "key", slot_filter(wanted.select("key"), slots), slots, "wanted_here").where("wanted_here").select("key", "text")
    pieces = stage(
        holders.dropDuplicates(["key"]).join(wanted, "key").select("text", "wanted").mapInArrow(
            _cut_out, "anchor long, content long, copies long, data binary"
        ),
        "stretch-bytes",
    )
    runs = _runs_of_pieces(pieces.withColumns({"low": F.lit(0), "high": F.lit(LENGTH - GRAM + 1)}))
    placed = candidates.join(runs, ["anchor", "content"]).select(
        "key", F.transform("runs", lambda r: F.struct((r["a"] + F.col("start")).alias("a"), (r["b"] + F.col("start")).alias("b"))).alias("runs")
    )
    return placed.groupBy("key").agg(F.flatten(F.collect_set("runs")).alias("runs"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``<id_col>, n_bytes, n_removed, n_spans, kept_sha256``.

    Removed is every byte covered by a string of ``LENGTH`` bytes that also
    starts anywhere else in the corpus, judged on the texts as they came.
    """
    rows = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))
    keyed = rows.withColumn("key", F.xxhash64("id", "text"))
    runs = stage(repeated_passages(keyed.select("key", "text")), "runs-by-text")
    slots = filter_size(runs.count())
    probed = probe(keyed, "key", slot_filter(runs.select("key"), slots), slots, "touched")
    schema = T.StructType(
        [T.StructField("id", docs.schema[id_col].dataType), *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")), T.StructField("kept_sha256", T.StringType())]
    )
    cut = (
        probed.where("touched")
        .join(runs, "key", "left")
        .select("id", "text", F.coalesce("runs", F.array().cast("array<struct<a:int,b:int>>")).alias("runs"))
        .mapInArrow(_remove, schema)
    )
    none = F.lit(0).cast("long")
    whole = probed.where("not touched").select(
        "id", F.octet_length("text").cast("long").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"), F.sha2("text", 256).alias("kept_sha256")
    )
    return cut.union(whole).withColumnRenamed("id", id_col)
