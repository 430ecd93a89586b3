"""Quality and toxicity of documents by hierarchical empirical Bayes.

Three kinds of evidence meet in a document's posterior:

* what its text shows: traits (words, and shapes such as pipes, capitals or
  repeated words) whose log likelihood ratio, learned from labelled documents,
  is clearly above zero;
* how the documents of its host fare on the whole;
* how those of its path within the host fare.

Hosts shrink toward the global rate and paths toward their host: each starts
with ``SHRINK`` documents' worth of its parent's rate, so a sparse site says
little and a large one speaks for itself. Site rates come from grouped sums,
one row for each path, which are then joined back to the documents.

Traits are learned from all labelled documents up to about ``TRAIN_DOCS``, and
from a random sample of that size beyond.

Defined cases: a null or empty text has no traits and takes the rate of its
site; null hosts and paths are sites of their own; without labels the rates
are one half and no text is held against a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.llm.scratch import stage
from sensorlake.llm.text_arrays import LOWER, mix, text_blocks, words

TRAIN_DOCS = 20_000
SHRINK = 50.0
LABELS = ("bad", "toxic")

IS_MARK = np.array([not chr(b).isalnum() and b < 128 for b in range(256)])
IS_CAPITAL = np.array([65 <= b <= 90 for b in range(256)])
SHAPES = ("marks", "capitals", "repeats", "pipes")


def traits(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(trait, text) pairs, distinct: the words of each text without their marks, and its shapes in tenths."""
    n_texts = len(offsets) - 1
    bare = np.where(IS_MARK[raw], np.uint8(0x20), LOWER[raw])
    found, counts = words(bare, offsets)
    owner = np.repeat(np.arange(n_texts), counts)
    sizes = np.maximum(np.diff(offsets), 1)
    before = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])
    again = np.zeros(len(found), bool)
    again[1:] = (found[1:] == found[:-1]) & (owner[1:] == owner[:-1])
    shares = (
        before(IS_MARK[raw] & (raw > 0x20)) / sizes,
        before(IS_CAPITAL[raw]) / sizes,
        np.bincount(owner, again, n_texts) / np.maximum(counts, 1),
        before(raw == ord("|")) / sizes * 5,
    )
    shapes = [mix(np.minimum(np.ceil(s * 10), 10).astype(np.uint64) + np.uint64(100 * k)) for k, s in enumerate(shares, 1)]
    keys = np.concatenate([found, *shapes]).view(np.int64)
    owner = np.concatenate([owner, *[np.flatnonzero(sizes)] * len(shapes)])
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    fresh = np.concatenate([[True], (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])])
    return keys[fresh], owner[fresh]


def _count_traits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, bad, toxic) to (trait, n, bad, toxic), summed within each block of texts."""
    for batch in batches:
        for row, raw, offsets in text_blocks(batch.column(0), 1 << 21):
            keys, owner = traits(raw, offsets)
            found, which = np.unique(keys, return_inverse=True)
            sums = [np.bincount(which, minlength=len(found))]
            for k in (1, 2):
                flag = batch.column(k).to_numpy(zero_copy_only=False)[row : row + len(offsets) - 1]
                sums.append(np.bincount(which, flag[owner], len(found)).astype(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, sums)], ["trait", "n", *LABELS])


def learn_traits(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(traits, their weights for each label, log odds of each label) from ``labelled`` (text, bad, toxic).

    A weight is the log likelihood ratio of having the trait, less one standard
    error. Only clear signs count: a weight of 1 or more, from a likelihood
    ratio test strict enough that chance alone passes about one trait of all.
    Signs of the contrary would add up with the length of a text and drown a
    few telling words.
    """
    sample = stage(labelled, "labelled")
    total = sample.agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in LABELS)).first()
    positives = np.array([total[c] or 0 for c in LABELS], float)
    log_odds = np.log((positives + 1) / (total.n - positives + 1))
    counted = sample.mapInArrow(_count_traits, "trait long, n long, bad long, toxic long").groupBy("trait")
    rows = stage(counted.agg(F.sum("n").alias("n"), *(F.sum(c).alias(c) for c in LABELS)), "traits")
    strict = 2 * float(np.log(max(rows.count(), 2)))

    def ratio_and_error(c: str, size: float) -> tuple[Column, Column]:
        with_it, without = F.col(c) + 0.5, F.col("n") - F.col(c) + 0.5
        ratio = F.log(with_it / F.lit(size + 1)) - F.log(without / F.lit(total.n - size + 1))
        return ratio, F.sqrt(1 / with_it + 1 / without)

    def test(c: str, size: float) -> Column:
        rate = (size + 0.5) / (total.n + 1)
        term = lambda k, share: F.when(k > 0, k * F.log(k / (F.col("n") * share))).otherwise(0.0)
        return 2 * (term(F.col(c), rate) + term(F.col("n") - F.col(c), 1 - rate))

    weight = {}
    for c, size in zip(LABELS, positives.tolist(), strict=True):
        ratio, error = ratio_and_error(c, size)
        weight[c] = F.when((test(c, size) > strict) & (ratio - error >= 1), ratio - error).otherwise(0.0)
    found = rows.select("trait", *(weight[c].alias(c) for c in LABELS)).where("bad <> 0 or toxic <> 0").orderBy("trait").toPandas()
    return found["trait"].to_numpy(np.int64), found[list(LABELS)].to_numpy(float), log_odds


def _evidence(model):
    """Arrow function: appends to (..., text) the summed weights of the text's traits for each label."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights = model.value
        for batch in batches:
            sums = [np.zeros((0, 2))]
            for _, raw, offsets in text_blocks(batch.column(3)):
                out = np.zeros((len(offsets) - 1, 2))
                if len(known):
                    keys, owner = traits(raw, offsets)
                    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                    hit = known[at] == keys
                    for k in range(2):
                        out[:, k] = np.bincount(owner[hit], weights[at[hit], k], len(out))
                out[np.diff(offsets) == 0] = 0
                sums.append(out)
            found = np.concatenate(sums)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found[:, 0]), pa.array(found[:, 1])], ["id", "host", "path", *LABELS])

    return weigh


def _logistic(x: Column) -> Column:
    return 1 / (1 + F.exp(-x))


def judge_documents(
    docs: DataFrame, labels: DataFrame, host: Column, path: Column, id_col: str = "doc_id", text_col: str = "text", shrink: float = SHRINK
) -> DataFrame:
    """One row per row of ``docs``: ``<id_col>, quality, toxicity, site_quality, site_toxicity, kept``.

    ``labels`` has ``<id_col>``, ``quality`` and ``toxic`` (1 or 0). ``quality`` is
    the probability of a good document; one is kept if it is more likely good
    than bad and more likely harmless than toxic.
    """
    marked = labels.where("quality is not null and toxic is not null").select(
        F.col(id_col).alias("label_id"), (F.col("quality") == 0).cast("int").alias("bad"), (F.col("toxic") == 1).cast("int").alias("toxic")
    )
    rows = docs.select(docs[id_col].alias("id"), host.alias("host"), path.alias("path"), docs[text_col].cast("string").alias("text"))
    share = min(1.0, TRAIN_DOCS / max(marked.count(), 1))
    sample = marked.where(F.pmod(F.xxhash64("label_id"), F.lit(1 << 20)) < F.lit(share * (1 << 20)))  # about TRAIN_DOCS rows at most
    labelled = rows.join(F.broadcast(sample), F.col("id") == F.col("label_id")).select("text", "bad", "toxic")
    known, weights, log_odds = learn_traits(labelled)
    model = docs.sparkSession.sparkContext.broadcast((known, weights))
    schema = T.StructType([*rows.schema.fields[:3], *(T.StructField(c, T.DoubleType()) for c in LABELS)])
    seen = stage(rows.mapInArrow(_evidence(model), schema), "text-evidence")

    prior = {c: float(x) for c, x in zip(LABELS, log_odds, strict=True)}
    sums = [F.count("*").alias("n"), *(F.sum(_logistic(F.col(c) + prior[c])).alias(c) for c in LABELS)]
    paths = stage(seen.groupBy("host", "path").agg(*sums), "paths")
    whole = paths.agg(F.sum("n").alias("n"), *(F.sum(c).alias(c) for c in LABELS)).first()
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), *(F.sum(c).alias(f"host_{c}") for c in LABELS))
    host_rate = lambda c: (F.col(f"host_{c}") + shrink * ((whole[c] or 0) + 1) / ((whole.n or 0) + 2)) / (F.col("host_n") + shrink)
    hosts = hosts.select(F.col("host").alias("of_host"), *(host_rate(c).alias(f"host_{c}") for c in LABELS))
    path_rate = lambda c: (F.col(c) + shrink * F.col(f"host_{c}")) / (F.col("n") + shrink)
    sites = stage(
        paths.join(hosts, F.col("host").eqNullSafe(F.col("of_host"))).select(
            F.col("host").alias("site_host"), F.col("path").alias("site_path"), *(path_rate(c).alias(f"site_{c}") for c in LABELS)
        ),
        "sites",
    )
    judged = seen.join(sites, F.col("host").eqNullSafe(F.col("site_host")) & F.col("path").eqNullSafe(F.col("site_path")))
    chance = {c: _logistic(F.col(c) + F.log(F.col(f"site_{c}") / (1 - F.col(f"site_{c}")))) for c in LABELS}
    return judged.select(
        F.col("id").alias(id_col),
        (1 - chance["bad"]).alias("quality"),
        chance["toxic"].alias("toxicity"),
        (1 - F.col("site_bad")).alias("site_quality"),
        F.col("site_toxic").alias("site_toxicity"),
        ((chance["bad"] < 0.5) & (chance["toxic"] < 0.5)).alias("kept"),
    )
