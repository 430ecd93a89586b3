"""Token ids of many texts at once.

Words are looked up by hash in an open table of numpy arrays, so a text costs
a few array operations and no Python loop over its words. Only words not met
before go through the tokenizer, all new ones of a block together.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np

from sensorlake.llm.text_arrays import word_hashes, word_spans


class WordTokenizer:
    """Token ids of whole texts, encoding each distinct word once.

    For tokenizers that drop white space and whose tokens, special ones
    included, never span it: the ids of a text are then those of its words in
    order.
    """

    SLOTS, MOST_KEPT = 1 << 20, 1 << 19  # words known for good: the first met, which common ones are
    TOGETHER = 8192  # words encoded at a time, which bounds the tokenizer's memory
    BETWEEN = "\x01"  # stands between words that are encoded together

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.between = self._encode(self.BETWEEN)
        self.keys, self.numbers = np.zeros(self.SLOTS, np.uint64), np.zeros(self.SLOTS, np.int32)
        self.ids, self.begin = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each known word, -1 for others."""
        slot = (hashes & np.uint64(self.SLOTS - 1)).astype(np.int64)
        key = self.keys[slot]
        found = np.where(key == hashes, self.numbers[slot], -1)
        open_ = np.flatnonzero((key != hashes) & (key != 0))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & (self.SLOTS - 1)
            key, wanted = self.keys[slot[open_]], hashes[open_]
            hit = key == wanted
            found[open_[hit]] = self.numbers[slot[open_[hit]]]
            open_ = open_[~hit & (key != 0)]
        return found

    def _keep(self, hashes: np.ndarray, first: int) -> None:
        """Enter new words under the numbers from ``first`` on."""
        slot = (hashes & np.uint64(self.SLOTS - 1)).astype(np.int64)
        number = np.arange(first, first + len(hashes))
        while len(hashes):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = hashes[free]  # of several for one slot, the last stays
            mine = free & (self.keys[slot] == hashes)
            self.numbers[slot[mine]] = number[mine]
            hashes, number, slot = hashes[~mine], number[~mine], (slot[~mine] + 1) & (self.SLOTS - 1)

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, number of ids of each word), from one text cut where the separator stands."""
        texts = [w.decode("utf-8", "replace") for w in words]
        joined = self._encode(f" {self.BETWEEN} ".join(texts))
        cuts = np.flatnonzero(joined == self.between[0])
        if len(self.between) == 1 and len(cuts) == len(words) - 1:
            return np.delete(joined, cuts), np.diff(np.concatenate([[-1], cuts, [len(joined)]])) - 1
        each = [self._encode(t) for t in texts]  # a word holds the separator itself
        return np.concatenate(each), np.array([len(x) for x in each])

    def encode(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(ids of all texts of a block, how many each word has, the byte after each word, words of each text)."""
        starts, ends, counts = word_spans(raw, offsets)
        hashes = word_hashes(raw, starts, ends)
        which, known = self._find(hashes), len(self.begin) - 1
        ids, begin = self.ids, self.begin
        missing = np.flatnonzero(which < 0)
        if len(missing):
            new, first, inverse = np.unique(hashes[missing], return_index=True, return_inverse=True)
            which[missing] = known + inverse
            at = missing[first]
            words = [raw[a:b].tobytes() for a, b in zip(starts[at], ends[at], strict=True)]
            encoded = [self._encode_words(words[k : k + self.TOGETHER]) for k in range(0, len(words), self.TOGETHER)]
            more, sizes = (np.concatenate(x) for x in zip(*encoded, strict=True))
            ids, begin = np.concatenate([ids, more]), np.concatenate([begin, begin[-1] + np.cumsum(sizes)])
            kept = min(known + len(new), self.MOST_KEPT)
            self._keep(new[: kept - known], known)
            self.ids, self.begin = ids[: begin[kept]], begin[: kept + 1]
        first, sizes = begin[which], begin[which + 1] - begin[which]
        before = np.cumsum(sizes) - sizes
        flat = ids[np.arange(int(sizes.sum())) + np.repeat(first - before, sizes)]
        return flat, sizes, ends, counts


def document_ids(tokenizer: WordTokenizer, raw: np.ndarray, offsets: np.ndarray, closing_id: int) -> Iterator[np.ndarray]:
    """The ids of each text of a block, without special tokens but for the closing one."""
    ids, sizes, _, counts = tokenizer.encode(raw, offsets)
    ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(counts)]
    begin = 0
    for end in ends:
        yield np.append(ids[begin:end], np.uint32(closing_id)).astype("<u4")
        begin = end


@functools.lru_cache(maxsize=1)
def worker_tokenizer(tokenizer_json: str) -> WordTokenizer:
    """One tokenizer for each worker process, so that later tasks find the words of earlier ones."""
    return WordTokenizer(tokenizer_json)
