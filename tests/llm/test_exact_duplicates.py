import hashlib
import random

import pytest

from faultline.llm.exact_duplicates import exact_duplicates

SCHEMA = "doc_id long, text string, entry string"


def expected(rows):
    groups = {}
    lowered = [(doc_id, "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")) for doc_id, text, _ in rows]
    for doc_id, text in lowered:
        groups.setdefault(text, []).append(doc_id)
    return sorted((doc_id, max(groups[text]), len(groups[text]), doc_id == max(groups[text]), hashlib.sha256(text.encode()).hexdigest()) for doc_id, text in lowered)


@pytest.mark.parametrize("limits", [{}, {"table_bytes": 3000}, {"table_bytes": 60_000, "most_buckets": 8}])
def test_rows_agree_with_a_direct_count_whatever_the_memory(spark, limits):
    rng = random.Random(4)
    texts = [None, "", " ", "Ä", "ä", "Same", "sAME", "k" * 50_000, "K" * 50_000, *(f"text {i}" for i in range(60))]
    rows = [(i, "one text in three" if i % 3 else rng.choice(texts), "x") for i in range(-5, 700)]
    rng.shuffle(rows)
    found = exact_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5), **limits)
    assert sorted(tuple(row) for row in found.collect()) == expected(rows)


def test_repeated_rows_and_null_ids_leave_one_row(spark):
    rows = [(7, "a", None), (7, "a", None), (None, "A", None), (None, "b", None), (None, "b", None)]
    found = exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((row.text_sha256[:4], row.keep_id, row.group_size) for row in found if row.kept) == [("3e23", None, 2), ("ca97", 7, 3)]
    assert len(found) == 5
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
