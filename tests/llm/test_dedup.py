import hashlib
import random
import re

import numpy as np
import pytest

from sensorlake.llm import passage_dedup
from sensorlake.llm.components import connected_components
from sensorlake.llm.embedding_dedup import near_duplicate_vectors
from sensorlake.llm.exact_dedup import drop_exact_copies, exact_copies
from sensorlake.llm.near_dedup import near_duplicates
from sensorlake.llm.passage_dedup import LENGTH, remove_repeated_passages
from sensorlake.llm.suffix_arrays import suffix_array


def test_exact_copies(odd_docs, no_docs):
    rows = sorted(exact_copies(odd_docs).collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0))
    assert len(rows) == odd_docs.count()
    found = {r.doc_id: (r.keep_id, r.group_size) for r in rows}
    assert found[2] == (1, 3) and found[3] == (1, 3)
    assert found[4] == (4, 2) and found[5] == (4, 2)  # null counts as empty
    assert found[6] == (6, 1)
    assert [r.kept for r in rows if r.doc_id == 7] in ([True, False], [False, True])
    text = re.sub(r"[\x20\x09-\x0D]+", " ", odd_docs.where("doc_id = 3").first().text)
    assert next(r for r in rows if r.doc_id == 3).text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_copies(no_docs).count() == 0


def test_drop_exact_copies_keeps_whole_rows(odd_docs, no_docs):
    kept = drop_exact_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((r.doc_id or -1) for r in kept.collect()) == [-1, 1, 4, 6, 7, 8, 9, 10]
    assert drop_exact_copies(no_docs).count() == 0


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text.translate({65 + k: 97 + k for k in range(26)}))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_near_duplicates_against_all_pairs(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(3, 120))]
        for _ in range(rng.randrange(1, 14)):
            copy = list(words)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = f"X{rng.randrange(50)}"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    sets = [shingle_set(t) for t in texts]
    pairs = [(i, j) for i in range(len(sets)) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    expected = smallest_reachable(range(len(sets)), pairs)
    rows = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {k: (len(s), expected[k]) for k, s in enumerate(sets)}
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    rows = near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in rows}
    assert found[2][1] == 1 and found[3][1] == 1
    assert found[4] == (0, 4) and found[5] == (0, 5) and found[6] == (0, 6)
    assert found[10] == (1, 10)
    assert near_duplicates(no_docs).count() == 0


def brute_force_removal(texts):
    seen = {}
    for t in texts:
        for k in range(len(t) - LENGTH + 1):
            seen[t[k : k + LENGTH]] = seen.get(t[k : k + LENGTH], 0) + 1
    for t in texts:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - LENGTH + 1):
            if seen[t[k : k + LENGTH]] > 1:
                gone[k : k + LENGTH] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        kept = bytes(np.frombuffer(t, np.uint8)[~gone])
        yield len(t), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()


def test_repeated_passages_against_all_strings(spark):
    rng = random.Random(9)
    fresh = lambda n: "".join(rng.choice("abcdefgh é\n") for _ in range(n))
    shared, short = fresh(260), fresh(LENGTH - 1)
    texts = [fresh(50) + shared + fresh(90), shared[30:], fresh(10) + shared + shared, short, short, "ab" * 180, "", fresh(LENGTH) * 2]
    texts += [fresh(300) for _ in range(5)]
    rows = remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows}
    assert found == dict(enumerate(brute_force_removal([t.encode() for t in texts])))


def test_passages_in_many_surroundings_are_split_exactly(spark, monkeypatch):
    """Shards of 3,000 bytes, so that the anchors of a passage in 60 texts are halved again and again."""
    monkeypatch.setattr(passage_dedup, "SHARD_BYTES", 3000)
    rng = random.Random(4)
    fresh = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    shared, starts = fresh(420), [fresh(70) for _ in range(4)]
    texts = [fresh(150) + rng.choice(starts)[rng.randrange(70) :] + shared[rng.randrange(40) : 420 - rng.randrange(90)] + fresh(150) for _ in range(60)]
    rows = remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows}
    assert found == dict(enumerate(brute_force_removal([t.encode() for t in texts])))


def test_repeated_passages_of_odd_rows(odd_docs, no_docs):
    rows = remove_repeated_passages(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    found = {r.doc_id: r for r in rows}
    assert found[4].n_bytes == 0 and found[7].n_removed == found[7].n_bytes and found[10].n_removed == 600
    assert remove_repeated_passages(no_docs).count() == 0


@pytest.mark.parametrize(("size", "symbols"), [(1, 1), (40, 1), (400, 2), (900, 30)])
def test_suffix_array_orders_all_suffixes(size, symbols):
    text = np.append(np.random.default_rng(size).integers(1, symbols + 1, size), 0).astype(np.int16)
    expected = sorted(range(len(text)), key=lambda k: text[k:].tolist())
    assert suffix_array(text, 10**9).tolist() == expected


def test_connected_components(spark):
    links = [(k, k + 1) for k in range(0, 40)] + [(100, 90), (90, 95), (7, 7)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {**{k: 0 for k in range(41)}, 100: 90, 90: 90, 95: 90}


def test_near_duplicate_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 8))
    vectors = [(c + rng.normal(size=8) * 0.28).tolist() for c in centres for _ in range(25)]
    vectors += [vectors[3], [x * 2 for x in vectors[5]]]
    odd = [None, [0.0] * 8, [1.0, None] * 4, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [1.0, 2.0]]
    rows = near_duplicate_vectors(spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")).collect()
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    similar = unit @ unit.T >= 0.95
    np.fill_diagonal(similar, False)
    expected = smallest_reachable(range(len(vectors)), list(zip(*np.nonzero(similar), strict=True)))
    found = {r.vec_id: (r.n_links, r.component_id) for r in rows}
    assert found == {**{k: (int(similar[k].sum()), expected[k]) for k in range(len(vectors))}, **{len(vectors) + k: (0, len(vectors) + k) for k in range(len(odd))}}


def test_small_blocks_and_cells_lose_no_link(spark, monkeypatch):
    for name, size in (("BLOCK", 8), ("CELL_SIZE", 20)):
        monkeypatch.setattr(f"sensorlake.llm.embedding_dedup.{name}", size)
    rng = np.random.default_rng(5)
    vectors = np.repeat(rng.normal(size=(12, 6)), 10, axis=0) + rng.normal(size=(120, 6)) * 0.3
    vectors[:2] = [[0.0, 1, 0, 0, 0, 0], [-0.0, 1, 0, 0, 0, 0]]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similar = (unit @ unit.T >= 0.95) & ~np.eye(len(unit), dtype=bool)
    rows = near_duplicate_vectors(spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: r.n_links for r in rows} == dict(enumerate(similar.sum(axis=1).tolist()))
