"""Words and shingles of many texts at once, as numpy arrays over their UTF-8 bytes.

Arrow hands a column of texts to Python as one buffer with offsets. The
functions here work on slices of that buffer, so the cost of a text is a few
array operations and not a Python loop over its words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES, BLOCK_ROWS = 1 << 18, 4096

_rng = np.random.default_rng(20240229)
#: A random odd value for each byte, the base of the word hash and the mixing factors.
BYTE_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


def text_blocks(
    column: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES, block_rows: int = BLOCK_ROWS
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of at most ``block_rows`` consecutive rows and ``block_bytes``; a longer text is a block of its own.

    Null texts are empty. ``offsets`` start at 0 and have one entry more than the block has rows.
    """
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.fill_null("") if column.null_count else column
    column = column.cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + block_bytes, "right")) - 1)
        end = min(end, row + block_rows, len(column))
        yield row, raw[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


def words(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word, words of each text) after lower-casing A-Z; words are runs of bytes other than white space."""
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    solid = ~IS_SPACE[raw]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    inner = offsets[1:-1]
    inner = inner[inner < len(raw)]
    first[inner] = solid[inner]  # a text begins a word even where the one before it ends in one
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    number = np.cumsum(first) - 1
    place = np.arange(len(raw)) - starts[np.maximum(number, 0)]
    powers = np.full(int(place.max()) + 1, BASE)
    powers[0] = 1
    powers = np.cumprod(powers)
    value = BYTE_VALUE[LOWER[raw]] * powers[np.maximum(place, 0)]
    value[~solid] = 0
    counts = np.diff(np.searchsorted(starts, offsets))
    return mix(np.add.reduceat(value, starts)), counts


def word_spans(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first byte of each word, byte after it, words of each text)."""
    solid = np.zeros(len(raw) + 2, bool)
    np.logical_not(IS_SPACE[raw], out=solid[1:-1])
    first, last = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(raw))]  # words never span two texts
    first[inner], last[inner - 1] = solid[inner + 1], solid[inner]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.diff(np.searchsorted(starts, offsets))


LANES = 8  # words up to 64 bytes are hashed 8 bytes at a time, all together
BELOW = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word as it is written, never 0."""
    padded = np.zeros((len(raw) // 8 + 2) * 8, np.uint8)
    padded[: len(raw)] = raw
    lanes, sizes = padded.view("<u8"), ends - starts
    out = np.zeros(len(starts), np.uint64)
    at = slice(None)
    for lane in range(LANES):
        first, left = starts[at] + 8 * lane, sizes[at] - 8 * lane
        cell, shift = first >> 3, ((first & 7) << 3).astype(np.uint64)
        value = (lanes[cell] >> shift) | (lanes[cell + 1] << (np.uint64(63) - shift) << np.uint64(1))
        out[at] = mix(out[at] * BASE + (value & BELOW[np.minimum(left, 8)]) + np.minimum(left, 8).astype(np.uint64))
        at = np.flatnonzero(sizes > 8 * lane + 8)
        if not len(at):
            break
    for k in at[sizes[at] > 8 * LANES]:
        out[k] = np.frombuffer(hashlib.blake2b(raw[starts[k] : ends[k]].tobytes(), digest_size=8).digest(), np.uint64)[0]
    out[out == 0] = 1
    return out


def shingles(raw: np.ndarray, offsets: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(distinct shingle hashes, text by text and sorted; where each text's begin) for runs of ``width`` words.

    A text with fewer words has its whole word sequence as its one shingle; a text without words has none.
    """
    hashes, counts = words(raw, offsets)
    n_texts = len(counts)
    begins = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(n_texts), counts)
    left = begins[1:][owner] - np.arange(len(hashes))  # words from here to the end of the text
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    out = np.zeros(len(hashes), np.uint64)
    for k in range(width):
        out = mix(out * BASE + np.where(left > k, padded[k : k + len(hashes)], np.uint64(k + 1)))
    full = (left >= width) | ((left == counts[owner]) & (counts[owner] < width))
    out, owner = out[full], owner[full]
    order = np.lexsort((out, owner))
    out, owner = out[order], owner[order]
    fresh = np.ones(len(out), bool)
    fresh[1:] = (out[1:] != out[:-1]) | (owner[1:] != owner[:-1])
    out, owner = out[fresh], owner[fresh]
    return out, np.searchsorted(owner, np.arange(n_texts + 1))
