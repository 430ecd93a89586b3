import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.llm import hard_negatives
from sensorlake.llm.hard_negatives import Bucket, mine_hard_negatives

SCHEMA = "vec_id long, label string, embedding array<float>, length int, row long"


def plain_negatives(rows):
    """Every anchor's hard negatives, by scoring all pairs."""
    good = [(i, lab, np.floor(256 * np.array(v, np.float32).astype(float))) for i, lab, v in rows if lab and v and all(x is not None and np.isfinite(x) for x in v)]
    found = set()
    for i, lab, v in good:
        if i % 5:
            continue
        scored = sorted((-int(v @ w), j, other) for j, other, w in good)
        for p, positive, _ in [s for s in scored if s[2] == lab and s[1] != i][:5]:
            fits = [s for s in scored if s[2] != lab and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            found |= {(i, positive, n + 1, j, -p, -s) for n, (s, j, _) in enumerate(fits)}
    return found


@pytest.mark.parametrize("bucket_rows", [7, 2048])
def test_hard_negatives_against_all_pairs(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", bucket_rows)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", bucket_rows)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(4, 6))
    rows = [(k, "abc"[rng.integers(3)], (centres[k % 4] + rng.normal(size=6) / 3).round(1).tolist()) for k in range(200)]
    rows += [(200, "a", [0.0] * 6), (205, "b", [0.0] * 6), (210, None, [1.0] * 6), (215, "a", None), (220, "a", [1.0, None, 0.0, 0.0, 0.0, 0.0])]
    rows += [(225, "a", [float("inf")] * 6), (230, "c", [30.0] * 6), (231, "a", [30.0] * 6)]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA)
    found = mine_hard_negatives(table, F.col("vec_id") % 5 == 0).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_negatives(rows)


def test_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(k // 2, "ab"[k // 2 % 2], [1.0, k // 4 / 10]) for k in range(16)], "vec_id long, label string, embedding array<double>")
    found = mine_hard_negatives(rows, F.col("vec_id") == 0, band=(0, 100)).collect()
    assert {r.positive_id for r in found} == {2, 4, 6} and all(r.negative_id % 2 for r in found)
    assert mine_hard_negatives(rows.where("false"), F.lit(True)).count() == 0


def test_candidates_hold_every_vector_within_reach():
    import pyarrow as pa

    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(500, 3))
    items = pa.StructArray.from_arrays([pa.array(range(500)), pa.array(["a"] * 500), pa.array([v.tobytes() for v in vectors])], ["id", "label", "vector"])
    bucket, pruned = Bucket(items), 0
    for v in vectors[:100]:
        unit = v / np.linalg.norm(v)
        for cosine in (0.3, 0.9, 0.99):
            found = bucket.candidates(unit, cosine)
            if found is not None:
                pruned += 1
                assert set(np.flatnonzero(bucket.unit @ unit >= cosine)) <= set(found)
    assert pruned > 100
