import random

import pytest

from faultline.llm import near_duplicates
from faultline.llm.components import connected_components


def made_texts():
    """Invented texts: families of copies with more and more changed words, and odd rows."""
    rng, rows = random.Random(4), []
    for family in range(12):
        base = [f"f{family}w{rng.randrange(400)}" for _ in range(rng.choice([12, 60, 150]))]
        for _ in range(10):
            copy = list(base)
            for _ in range(rng.randrange(len(base) // 8 + 1)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}"
            rows.append(" ".join(copy))
    rows += ["", None, "  ", "single", "SINGLE", "two words", rows[0].upper(), rows[0]]
    order = list(range(len(rows)))
    rng.shuffle(order)
    return list(zip(order, rows, strict=True))


def brute_force(rows, size, percent):
    sets = {}
    for key, text in rows:
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    label = {key: key for key in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(label[a], label[b])
            changed |= label[a] != least or label[b] != least
            label[a] = label[b] = least
    return {key: (len(sets[key]), label[key]) for key in sets}


@pytest.mark.parametrize(("block", "size"), [(1024, 2), (3, 2), (1024, 5)])
def test_groups_match_brute_force_also_over_many_blocks(spark, monkeypatch, block, size):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", block)
    rows = made_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS component", "1 AS part")
    got = {row.doc_id: (row.n_shingles, row.component_id) for row in near_duplicates.near_duplicates(docs, size).collect()}
    assert got == brute_force(rows, size, 80)


def test_repeated_rows_leave_one_and_rows_without_key_stay(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (3, "other text"), (None, "no key"), (None, "no key")], "doc_id long, text string")
    left = near_duplicates.without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(str(row.doc_id) for row in left.collect()) == ["1", "3", "None", "None"]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    edges = spark.createDataFrame([*chain, (7, 7), (9, 1), (5, 1), (9, 5), (None, 3)], "a long, b long")
    got = {row.node: row.component for row in connected_components(edges).collect()}
    assert got == {**{i: 100 for i in range(101, 141)}, 5: 1, 9: 1}
