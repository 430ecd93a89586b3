"""Language identification with string kernels.

Two texts are as similar as the share of byte n-grams of length 2 to 4 that
both contain (the blended-spectrum presence kernel, normalised). Kernel values
against a set of landmark texts, whitened by the landmarks' own kernel matrix
(the Nystroem map), stand for a text. Ridge regression on them gives a score
for each language against the rest. As the kernel is a sum over n-grams, the
model comes down to a weight for each n-gram of the landmarks and language; a
text's score is the sum over its different n-grams, divided by the root of
their number. N-grams are compared as they are, so long texts stay distinct.

The model is fitted on a bounded sample of labelled texts: about
``TRAIN_TEXTS`` in total, dealt evenly to the languages.

Defined cases: a null text and one without a letter are ``und`` with score 0;
rows without a language are never learned from; without any labelled text
every text is ``und``. An input column named like a result column is replaced.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.scratch import small_batches, stage
from sensorlake.llm.text_arrays import LOWER, text_blocks

UNKNOWN = "und"
SIZES = (2, 3, 4)
TRAIN_TEXTS, LANDMARKS, RIDGE = 2000, 128, 1e-3

#: Bytes as the kernel sees them: A-Z in lower case, other ASCII as a space.
FOLD = LOWER.copy()
FOLD[[b for b in range(128) if not chr(b).isalpha()]] = 0x20


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; null for a null text."""
    return F.rlike(text, F.lit(r"\p{L}"))


def distinct_grams(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, n-gram) of the different n-grams of each text, text by text. No folded byte is 0, so n-grams of all lengths differ."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    folded = FOLD[raw].astype(np.int64)
    gram, found = folded, [np.zeros(0, np.int64)]
    for n in range(2, max(SIZES) + 1):
        gram = gram[:-1] << 8 | folded[n - 1 :]
        if n in SIZES:
            inside = owner[: len(gram)] == owner[n - 1 :]
            found.append(np.unique((owner[: len(gram)] << 32 | gram)[inside]))
    keys = np.sort(np.concatenate(found))
    return keys >> 32, keys & 0xFFFFFFFF


def _summed(owner: np.ndarray, grams: np.ndarray, n_texts: int, known: np.ndarray, values) -> np.ndarray:
    """For each text the sum of ``values(places in known)`` over its n-grams, divided by the root of their number."""
    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    hit = known[at] == grams
    total = np.stack([np.bincount(owner[hit], column, n_texts) for column in values(at[hit]).T], axis=1)
    return total / np.sqrt(np.maximum(np.bincount(owner, minlength=n_texts), 1))[:, None]


@dataclass
class Landmarks:
    grams: np.ndarray  # sorted
    bits: np.ndarray  # n-gram by landmark, packed: which landmarks contain it
    sizes: np.ndarray  # different n-grams of each landmark

    @classmethod
    def of(cls, texts: list[np.ndarray]) -> Landmarks:
        """From the different n-grams of each landmark."""
        grams = np.unique(np.concatenate([*texts, [-1]]))  # never empty
        bits = np.zeros((len(grams), -(-len(texts) // 8)), np.uint8)
        for k, own in enumerate(texts):
            bits[np.searchsorted(grams, own), k // 8] |= 128 >> k % 8
        return cls(grams, bits, np.array([max(len(own), 1) for own in texts]))

    def members(self, at: np.ndarray) -> np.ndarray:
        return np.unpackbits(self.bits[at], axis=1, count=len(self.sizes))

    def kernel(self, owner: np.ndarray, grams: np.ndarray, n_texts: int) -> np.ndarray:
        """Text by landmark."""
        return _summed(owner, grams, n_texts, self.grams, self.members) / np.sqrt(self.sizes)


@dataclass
class LanguageModel:
    languages: list[str]
    grams: np.ndarray  # sorted
    weights: np.ndarray  # n-gram by language
    bias: np.ndarray

    def scores(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Score of each language for each text."""
        return _summed(*distinct_grams(raw, offsets), len(offsets) - 1, self.grams, self.weights.__getitem__) + self.bias


def fit(landmarks: Landmarks, own: np.ndarray, kernel: np.ndarray, languages: list[str]) -> LanguageModel:
    """Ridge regression of each language against the rest on Nystroem features.

    ``own`` is the kernel matrix of the landmarks, ``kernel`` that of the texts against them.
    """
    names = sorted(set(languages))
    target = (np.array(languages)[:, None] == np.array(names)[None, :]).astype(np.float64)
    values, vectors = np.linalg.eigh(own)
    whiten = vectors / np.sqrt(np.maximum(values, 1e-6)) @ vectors.T
    features = kernel @ whiten
    mean, share = features.mean(axis=0), target.mean(axis=0)
    centred = features - mean
    solved = np.linalg.solve(centred.T @ centred + RIDGE * len(kernel) * np.eye(len(own)), centred.T @ (target - share))
    by_landmark = whiten @ solved / np.sqrt(landmarks.sizes)[:, None]
    weights = np.empty((len(landmarks.grams), len(names)), np.float32)
    for first in range(0, len(weights), 1 << 16):  # bounds the memory
        at = np.arange(first, min(first + (1 << 16), len(weights)))
        weights[at] = landmarks.members(at) @ by_landmark
    return LanguageModel(names, landmarks.grams, weights, share - mean @ solved)


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts to their different n-grams."""
    for batch in batches:
        for _, raw, offsets in text_blocks(batch.column(0)):
            owner, grams = distinct_grams(raw, offsets)
            ends = np.searchsorted(owner, np.arange(1, len(offsets) - 1))
            yield pa.RecordBatch.from_arrays([pa.array([g.astype(np.uint32).tobytes() for g in np.split(grams, ends)], pa.binary())], ["grams"])


def _compared(shared):
    """Arrow function: (lang, text) to (lang, kernel values against the landmarks)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, raw, offsets in text_blocks(batch.column(1)):
                kernel = shared.value.kernel(*distinct_grams(raw, offsets), len(offsets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(kernel)), pa.array([k.tobytes() for k in kernel], pa.binary())], ["lang", "kernel"]
                )

    return compare


def train(labelled: DataFrame, train_texts: int = TRAIN_TEXTS) -> LanguageModel | None:
    """Fit on a sample of ``labelled`` (id, lang, text) of about ``train_texts`` rows, as many from each language."""
    rows = labelled.where("lang is not null and text is not null").withColumn("text", F.lower("text"))
    counts = rows.groupBy("lang").count()
    n_languages = counts.count()
    if not n_languages:
        return None
    place = F.pmod(F.xxhash64(F.lit(7), "id", "text"), F.lit(1 << 30))
    sample = rows.join(F.broadcast(counts), "lang").where(place / F.lit(float(1 << 30)) * F.col("count") < train_texts / n_languages)
    sample = stage(sample.select("lang", "text", place.alias("place")), "language-sample")
    nth: Counter[str] = Counter()
    turns = []
    for r in sample.select("lang", "place").distinct().orderBy("place", "lang").collect():
        turns.append((nth[r.lang], r.place))
        nth[r.lang] += 1
    if not turns:
        return None
    chosen = [place for _, place in sorted(turns)[:LANDMARKS]]  # in turn from each language
    found = sample.where(F.col("place").isin(chosen)).dropDuplicates(["place"]).select("text").mapInArrow(_listed, "grams binary").collect()
    texts = [np.frombuffer(r.grams, np.uint32).astype(np.int64) for r in found]
    landmarks = Landmarks.of(texts)
    own = np.concatenate([landmarks.kernel(np.zeros(len(t), np.int64), t, 1) for t in texts])
    shared = sample.sparkSession.sparkContext.broadcast(landmarks)
    compared = sample.select("lang", "text").mapInArrow(_compared(shared), "lang string, kernel binary").orderBy("lang", "kernel").collect()
    kernel = np.frombuffer(b"".join(r.kernel for r in compared)).reshape(len(compared), -1)
    return fit(landmarks, own, kernel, [r.lang for r in compared])


def identify_language(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``lang_pred`` and ``score`` (0 to 1) of every whole text."""
    docs = docs.drop("lang_pred", "score")
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = np.array(shared.value.languages, object)
        for texts in columns:
            languages, scores = [np.zeros(0, object)], [np.zeros(0)]
            for _, raw, offsets in text_blocks(texts):
                found = shared.value.scores(raw, offsets)
                languages.append(known[found.argmax(axis=1)])
                scores.append(np.clip(found.max(axis=1), 0, 1).astype(np.float64))
            valid = texts.is_valid().to_numpy(zero_copy_only=False)
            answers = np.where(valid, np.concatenate(languages), UNKNOWN), np.where(valid, np.concatenate(scores), 0.0)
            yield pa.StructArray.from_arrays([pa.array(answers[0], pa.string()), pa.array(answers[1])], ["lang_pred", "score"])

    text = docs[text_col].cast("string")  # only this column goes to Python
    found = predict(F.when(has_letter(text), F.lower(text)))
    names = [f"c{i}" for i in range(len(docs.columns))]
    rows = docs.select("*", found.alias("found")).toDF(*names, "found")
    return rows.select(*names, "found.lang_pred", "found.score").toDF(*docs.columns, "lang_pred", "score")
