"""Stretches of text that repeat themselves, found by recompression.

A run is a stretch of words with smallest period p (words p apart are equal)
that holds at least ``MIN_PERIODS`` periods and ``MIN_WORDS`` words and that
no neighbouring word extends. Any run of period p covers a point of the grid
0, 2p, 4p, ... together with the 2p words after it, so all runs come to light
by looking at n/2 + n/4 + n/6 + ... places. A few words are compared there;
what is equal so far is a candidate.

How far a candidate extends is answered by a grammar. Recompression rewrites
the words of all documents with candidates again and again: first every block
of one repeated symbol becomes a new symbol, then every pair of a left and a
right symbol, where the alphabet is split anew each time. Equal stretches are
rewritten alike but for their edges, so the common extension of two places is
found by climbing the levels while they agree and descending where they
differ, in steps that grow with the logarithm of the text. No suffix array is
built. All queries of a block of texts climb and descend together.

Words are told apart by a 64-bit hash; the grammar's own symbols are exact.

Defined cases: a null text is empty; texts without a run come back with white
space made single; repeated rows are treated each on its own; an empty input
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sensorlake.llm.text_arrays import mix, text_blocks, word_hashes, word_spans

MIN_WORDS, MIN_PERIODS = 6, 4
BLOCK_BYTES = 1 << 20
CANDIDATES = 1 << 21  # grid points looked at together


class RunLengthGrammar:
    """Levels of block and pair compression over a sequence, for common extensions of many pairs of places."""

    def __init__(self, sequence: np.ndarray):
        self.levels: list[tuple[np.ndarray, bool, np.ndarray, np.ndarray]] = []  # symbols, by blocks?, parents, first children
        symbols, by_blocks = np.unique(sequence, return_inverse=True)[1], True
        while len(symbols) > 1:
            head = np.ones(len(symbols) + 1, bool)
            if by_blocks:
                head[1:-1] = symbols[1:] != symbols[:-1]
            else:
                left = (mix(symbols.astype(np.uint64) + np.uint64(len(self.levels) << 40)) & np.uint64(1)).astype(bool)
                head[1:-1] = ~(left[:-1] & ~left[1:])
            first = np.flatnonzero(head)
            size = np.diff(first)
            second = size if by_blocks else np.where(size == 2, symbols[np.minimum(first[:-1] + 1, len(symbols) - 1)] + 1, 0)
            self.levels.append((np.append(symbols, -1), by_blocks, np.cumsum(head) - 1, first))
            symbols = np.unique(symbols[first[:-1]] << 32 | second, return_inverse=True)[1]
            by_blocks = not by_blocks
        self.levels.append((np.append(symbols, -1), True, np.zeros(0, np.int64), np.zeros(0, np.int64)))

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols agree from places ``a`` and ``b`` on; every ``a`` lies before its ``b``."""
        start, a, b = a, a.copy(), b.copy()
        differ: list[np.ndarray] = []  # by level: queries that agree no further there
        up = np.arange(len(a))
        for symbols, by_blocks, parent, first in self.levels:
            same = symbols[a[up]] == symbols[b[up]]
            stopped, up = up[~same], up[same]
            if not len(up):
                differ.append(stopped)
                break
            x, y = a[up], b[up]
            inside = (first[parent[x]] != x) | (first[parent[y]] != y)
            x_left, y_left = (first[parent[p] + 1] - p if by_blocks else 1 for p in (x, y))
            step = np.where(inside, np.minimum(x_left, y_left), 0)
            a[up], b[up] = x + step, y + step
            uneven = inside & (x_left != y_left)
            differ.append(np.concatenate([stopped, up[uneven]]))
            up = up[~uneven]
            a[up], b[up] = parent[a[up]], parent[b[up]]
        down = np.zeros(0, np.int64)
        for level in range(len(differ) - 1, 0, -1):
            down = np.concatenate([down, differ[level]])
            symbols, by_blocks, parent, first = self.levels[level - 1]
            x, y = first[a[down]], first[b[down]]
            same = symbols[x] == symbols[y]
            if by_blocks:
                step = np.zeros(len(down), np.int64)
                step[same] = np.minimum(*(first[parent[p[same]] + 1] - p[same] for p in (x, y)))
            else:
                step = same.astype(np.int64)
            a[down], b[down] = x + step, y + step
        return a - start


def _candidates(words: np.ndarray, begins: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, place, period) of the grid points after which two periods seem equal."""
    periods = counts // MIN_PERIODS
    periods[counts < MIN_WORDS] = 0
    text = np.repeat(np.arange(len(counts)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    points = counts[text] // (2 * period)
    before = np.concatenate([[0], np.cumsum(points)])
    found = [np.zeros((3, 0), np.int64)]
    low = 0
    while low < len(text):
        high = max(low + 1, int(np.searchsorted(before, before[low] + CANDIDATES, "right")) - 1)
        which = np.repeat(np.arange(low, high), points[low:high])
        p = period[which]
        at = begins[text[which]] + 2 * p * (np.arange(before[low], before[high]) - before[which])
        for share in (0, 1, 2):  # the first, middle and last word of a period
            offset = np.where(p == 1, MIN_WORDS // 2 * share // 2, (p - 1) * share // 2)
            place = np.minimum(at + offset, len(words) - 1 - p)
            equal = words[place] == words[place + p]
            which, p, at = which[equal], p[equal], at[equal]
        found.append(np.stack([text[which], at, p]))
        low = high
    return tuple(np.concatenate(found, axis=1))


def runs_of_words(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, length, period) of all runs, by text, start and period; ``words`` holds the texts one after another."""
    ends = np.cumsum(counts)
    begins = ends - counts
    text, at, period = _candidates(words, begins, counts)
    if not len(text):
        return text, at, period, period
    chosen = np.unique(text)
    inside = np.repeat(np.isin(np.arange(len(counts)), chosen), counts)
    words, moved = words[inside], np.cumsum(inside) - 1
    at = moved[at]
    ends, begins = (moved[x[text] - shift] + shift for x, shift in ((ends, 1), (begins, 0)))
    forward = RunLengthGrammar(words).common_extension(at, at + period)
    backward = RunLengthGrammar(words[::-1]).common_extension(len(words) - at - period, len(words) - at)
    start = at - np.minimum(backward, at - begins)
    length = np.minimum(at + period + forward, ends) - start
    long = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    text, start, length, period = text[long], (start - begins)[long], length[long], period[long]
    order = np.lexsort((period, length, start, text))  # the least period of a stretch comes first
    text, start, length, period = text[order], start[order], length[order], period[order]
    fresh = np.ones(len(text), bool)
    fresh[1:] = (text[1:] != text[:-1]) | (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    text, start, length, period = text[fresh], start[fresh], length[fresh], period[fresh]
    order = np.lexsort((period, start, text))
    return text[order], start[order], length[order], period[order]


def _collapsed(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray, kept: np.ndarray, n_texts: int) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    starts, ends, owner = starts[kept], ends[kept], owner[kept]
    followed = np.append(owner[1:] == owner[:-1], False)[: len(owner)]
    edge = np.zeros(len(raw) + 1, np.int8)
    edge[starts] += 1
    edge[ends] -= 1
    inside = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    spaces = ends[followed]
    inside[spaces] = True
    out = raw.copy()
    out[spaces] = 0x20
    sizes = np.bincount(owner, ends - starts + followed, n_texts).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pa.LargeStringArray.from_buffers(n_texts, pa.py_buffer(offsets.tobytes()), pa.py_buffer(out[inside].tobytes())).cast(pa.string())


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, runs, collapsed)."""
    for batch in batches:
        for row, raw, offsets in text_blocks(batch.column(1), BLOCK_BYTES):
            starts, ends, counts = word_spans(raw, offsets)
            text, start, length, period = runs_of_words(word_hashes(raw, starts, ends), counts)
            first = (np.cumsum(counts) - counts)[text] + start
            depth = np.zeros(len(starts) + 1, np.int64)
            np.add.at(depth, first + period, 1)
            np.add.at(depth, first + length, -1)
            owner = np.repeat(np.arange(len(counts)), counts)
            bounds = np.searchsorted(text, np.arange(len(counts) + 1)).astype(np.int32)
            runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(row, len(counts)),
                    pa.ListArray.from_arrays(pa.array(bounds), runs),
                    _collapsed(raw, starts, ends, owner, np.cumsum(depth[:-1]) == 0, len(counts)),
                ],
                ["id", "runs", "collapsed"],
            )


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``<id_col>, runs, collapsed``.

    ``runs`` lists start, length and period of every run in words, by start
    and period. ``collapsed`` is the text without the repeats: of each run
    only the first period stays, and words are joined by single spaces.
    """
    run = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])
    schema = T.StructType(
        [T.StructField("id", docs.schema[id_col].dataType), T.StructField("runs", T.ArrayType(run)), T.StructField("collapsed", T.StringType())]
    )
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    return rows.mapInArrow(_scan, schema).withColumnRenamed("id", id_col)
