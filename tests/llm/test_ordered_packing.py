import zlib

import numpy as np
from tokenizers import Tokenizer

from sensorlake.llm.ordered_packing import best_cuts, pack_in_order
from sensorlake.llm.packing import pack_documents
from sensorlake.llm.queries import word_tokenizer


def padding(size, capacity):
    return 0 if size & (size - 1) == 0 else capacity - size


def test_cuts_cost_no_more_than_any_others():
    rng = np.random.default_rng(1)
    for _ in range(150):
        capacity = int(rng.choice([7, 8, 16, 20]))
        places = np.concatenate([[0], np.cumsum(rng.integers(1, capacity + 1, rng.integers(1, 30)))])
        penalties = rng.integers(0, 9, len(places))
        least = [0]
        for i in range(1, len(places)):
            reach = [j for j in range(i) if places[i] - places[j] <= capacity]
            least.append(penalties[i] + min(least[j] + padding(places[i] - places[j], capacity) for j in reach))
        cuts = best_cuts(places, penalties, capacity)
        sizes = np.diff(cuts)
        assert cuts[0] == 0 and cuts[-1] == places[-1] and sizes.max() <= capacity
        assert sum(padding(s, capacity) for s in sizes) + penalties[np.searchsorted(places, cuts[1:])].sum() == least[-1]


def test_every_token_lies_in_one_place(spark, odd_docs, no_docs):
    # special tokens inside a text stay what the tokenizer makes of them
    special = spark.createDataFrame([(20, "hello <|endoftext|> world"), (21, "a<|endoftext|>b \x01 c")], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").dropDuplicates(["doc_id"]).union(special).coalesce(1)
    tokenizer = Tokenizer.from_str(word_tokenizer())
    expected = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1] for r in docs.collect()}
    rows = pack_in_order(docs, word_tokenizer(), capacity=64).collect()
    for doc_id, ids in expected.items():
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        assert [i for r in pieces for i in r.ids] == ids
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert all(r.doc_tokens == len(ids) and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in pieces)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64
    assert sum(padding(s, 64) for s in sequences.values()) < 0.15 * sum(sequences.values())
    assert pack_in_order(no_docs, word_tokenizer()).count() == 0
    best_fit = pack_documents(special, word_tokenizer()).collect()
    assert {r.doc_id: r.ids for r in best_fit} == {k: expected[k] for k in (20, 21)}
