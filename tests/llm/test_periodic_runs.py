import re

import numpy as np

from sensorlake.llm.periodic_runs import RunLengthGrammar, periodic_runs, runs_of_words
from sensorlake.llm.queries import periodic_runs_report


def plain_runs(words):
    """(start, length, period) of all runs, by trying every period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            length = j + period - i
            if j > i and length >= max(6, 4 * period):
                found.setdefault((i, length), period)
            i = j + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_common_extensions_of_all_pairs():
    rng = np.random.default_rng(1)
    for turn in range(60):
        text = rng.integers(0, 1 + turn % 4, rng.integers(2, 60))
        if turn % 3 == 0:
            text = np.append(np.tile(text[:5], 9), 7)
        a, b = np.triu_indices(len(text), 1)
        for x, y, n in zip(a, b, RunLengthGrammar(text).common_extension(a, b), strict=True):
            assert (text[x : x + n] == text[y : y + n]).all()
            assert y + n == len(text) or text[x + n] != text[y + n]


def test_runs_against_every_period():
    rng = np.random.default_rng(2)
    for turn in range(100):
        texts = []
        for _ in range(rng.integers(1, 7)):
            words = rng.integers(1, 3 + turn % 5, rng.integers(0, 70))
            texts.append(np.concatenate([words[:9], np.tile(words[: 1 + turn % 11], 6)]) if turn % 2 else words)
        found = runs_of_words(np.concatenate(texts).astype(np.uint64), np.array([len(t) for t in texts]))
        for k, words in enumerate(texts):
            assert [tuple(r) for r in np.stack(found[1:], axis=1)[found[0] == k]] == plain_runs(words.tolist())


def test_runs_of_odd_rows(spark, odd_docs, no_docs):
    rows = periodic_runs(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])
        runs = [tuple(x) for x in r.runs]
        if len(words) < 1000:
            assert runs == plain_runs(words)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert periodic_runs(no_docs).count() == 0


def test_report_prefers_the_most_repeats(spark):
    text = "a b " * 4 + "x " + "c " * 9 + "y " + "d " * 9
    report = periodic_runs_report(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(report[0])[:6] == (1, 3, 9, 9, 1, 9000)
    assert tuple(report[1])[:6] == (2, 0, None, None, None, None)
