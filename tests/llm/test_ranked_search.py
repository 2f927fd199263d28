import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from faultline.llm import ranked_search


def direct_search(docs, queries, most):
    """Scores every document for every query."""
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = {doc_id: Counter(split(text)) for doc_id, text in docs}
    documents, total = sum(bool(c) for c in counts.values()), sum(c.total() for c in counts.values())
    holders = Counter(term for c in counts.values() for term in c)
    rows = []
    for item_id, text in queries:
        scores = []
        for doc_id, held in counts.items():
            pace = 75 + (25 * held.total() * documents) // max(total, 1)
            worth = lambda term: math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[term] + 1))) * (10**9 * held[term] // (1000 * held[term] + 12 * pace))
            scores.append((-sum(worth(term) for term in split(text)), doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(s for s in scores if s[0])[:most], 1)]
    return sorted(rows)


def collection(count):
    rng = random.Random(8)
    words = ["the", "of", *(f"w{i}" for i in range(50)), "Straße", "ÉTÉ", "x_y", "日本"]
    text = lambda n: " ".join(words[min(int(rng.paretovariate(0.7)) - 1, len(words) - 1)] for _ in range(n))
    docs = [(i, text(rng.randrange(1, 60))) for i in range(count)] + [(-1, None), (-2, ""), (-3, "-- !"), (-4, "the " * 5000)]
    docs += [(10_000 + i, "w3 w4 w5") for i in range(40)]
    return docs, [(i, text(rng.randrange(1, 12))) for i in range(25)] + [(90, None), (91, "absent words"), (92, "w3 W3 w4, of of of"), (93, "strasse STRAßE 日本")]


@pytest.mark.parametrize(("block", "characters"), [(8192, 10**6), (16, 600)])
def test_ranks_agree_with_scoring_everything(spark, monkeypatch, block, characters):
    docs, queries = collection(600)
    monkeypatch.setattr(ranked_search, "ROUND_CHARS", characters)
    table = spark.createDataFrame([(*row, 0) for row in docs], "doc_id long, text string, query int").repartition(3)
    found = ranked_search.best_documents(table, spark.createDataFrame([*queries, queries[0]], "item_id long, text string"), 7, block)
    assert sorted(tuple(row) for row in found.collect()) == direct_search(docs, queries, 7)


def test_blocks_skip_documents_but_no_hits():
    weights = np.array([5, 9, 20])
    schema = ranked_search.pa.schema([("doc_ids", ranked_search.pa.list_(ranked_search.pa.int64())), *[(n, ranked_search.pa.list_(ranked_search.pa.int32())) for n in ("terms", "starts", "docs", "values", "pairs")], ("joint", ranked_search.pa.list_(ranked_search.pa.int64()))])
    counts = ranked_search.pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3], "n": [9, 9, 9], "terms": [[0, 1], [0], [1, 2]], "counts": [[1, 1], [8], [8, 1]]})
    (built,) = ranked_search._build_blocks(iter([counts]), weights, [(0, 1)], 3, 27, 8, schema)
    block = ranked_search.Block(built, 0, weights, [(0, 1)])
    assert block.joint[0, 1] < block.most[0] + block.most[1]
    assert [len(block.search([(0, 1), (1, 1), (2, 1)], [(0, 1)], least)[0]) for least in (1, 10**12)] == [3, 0]


def test_nothing_to_search(spark):
    docs, queries = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.best_documents(docs.limit(0), queries).count() == 0
    assert ranked_search.best_documents(docs, queries.limit(0)).count() == 0
