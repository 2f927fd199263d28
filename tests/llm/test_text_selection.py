import random

import numpy as np
from pyspark.sql import functions as F

from faultline.llm import boosted_trees, decontamination, mixing, quality_classifier, sharding


def test_contained_items_are_found_in_long_documents(spark):
    rng = random.Random(2)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    items = [(i, words(n)) for i, n in enumerate([5, 15, 40, 300])]
    edited = list(items[3][1])
    edited[100] = "edit"
    docs = [
        (10, words(2000) + items[1][1] + words(50)),
        (11, [word.upper() for word in items[2][1]] + words(9)),
        (12, words(5) + edited),
        (13, words(400)),
        (14, items[2][1][:25] + words(30)),
        (15, items[0][1]),
    ]
    docs = spark.createDataFrame([(key, " ".join(text), 0) for key, text in docs] + [(16, None, 0), (17, "", 0)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(key, " ".join(text)) for key, text in items] + [(8, None), (9, "")], "item_id long, text string")
    found = {(row.doc_id, row.item_id) for row in decontamination.contaminated(docs, benchmark).collect()}
    assert found == {(10, 1), (11, 2), (12, 3), (15, 0)}
    assert {row.doc_id for row in decontamination.without_contaminated(docs, benchmark).collect()} == {13, 14, 16, 17}
    assert decontamination.contaminated(docs, benchmark.limit(0)).count() == 0


def sized_documents(spark):
    counts = {"a": 900, "b": 300, "c": 300, None: 200}
    rows = [(source, i) for source, n in counts.items() for i in range(n)]
    docs = spark.createDataFrame([(i, source, "w " * (1 + i * 7 % 40)) for i, (source, _) in enumerate(rows)], "doc_id long, source string, text string")
    return docs.unionByName(spark.createDataFrame([(9999, "a", None), (9998, "empty", "")], docs.schema))


def test_mix_comes_near_its_targets_and_repeats(spark):
    docs = sized_documents(spark)
    rows = mixing.mix(docs).collect()
    assert len(rows) == docs.count()
    targets = {(row.source_size, row.target) for row in rows}
    total = sum(size for size, _ in targets)
    assert abs(sum(target for _, target in targets) - 1.5 * total) < 1e-6 * total
    for size, target in targets:
        taken = sum(row.taken for row in rows if row.source_size == size)
        assert target <= 2 * size and abs(taken - target) <= 80
    assert sorted(mixing.mix(docs.repartition(7)).collect(), key=str) == sorted(rows, key=str)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(mixing.word_count("text"))).first()[0] == sum(row.taken for row in rows)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_targets_share_what_small_sources_cannot_use(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), ("d", 1000)], "source string, size long")
    got = {row.source: row.target for row in mixing.source_targets(sizes).collect()}
    # a and d weigh 5, b 2 and c 1; a stops at 20 and d at 2000, and 2495 words are left for b and c.
    assert got["a"] == 20 and got["d"] == 2000
    assert abs(got["b"] - 2495 * 2 / 3) < 1e-6 and abs(got["c"] - 2495 / 3) < 1e-6


def test_shards_are_equally_full_and_mostly_stay(spark):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("x").alias("slot")).union(spark.createDataFrame([(None, "y")] * 50, "doc_id long, slot string"))
    placed = {shards: sharding.assign_shards(rows, shards).collect() for shards in (8, 9)}
    for shards, found in placed.items():
        slots = {}
        for row in found:
            slots.setdefault(row.shard, []).append(row.slot)
        assert len(slots) == shards and all(sorted(own) == list(range(len(own))) for own in slots.values())
        assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    before, after = ({row.doc_id: row.shard for row in found if row.doc_id is not None} for found in placed.values())
    assert sum(before[key] != after[key] for key in before) < 0.45 * len(before)
    assert sharding.assign_shards(rows.limit(0)).count() == 0


def test_trees_learn_a_rule_that_one_column_cannot_tell():
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(4000, 4))
    labels = ((rows[:, 0] > 0) ^ (rows[:, 2] > 0.5)).astype(float)
    trees = boosted_trees.fit(rows[:3000], labels[:3000])
    assert ((trees.predict(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.95
    assert boosted_trees.fit(rows[:0], labels[:0]).predict(rows[:3]).tolist() == [0.5] * 3


def test_scores_hold_on_documents_without_labels(spark):
    rng = random.Random(5)
    good = lambda: " ".join(rng.choice(["tree", "river", "stone", "light", "house"]) + str(rng.randrange(99)) for _ in range(80))
    rows = [(i, good() if i % 3 else good().replace(" ", "### ").upper()) for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, None), (601, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 600, 2)] + [(1, None), (None, 1)], "doc_id long, quality int")
    scores = {row.doc_id: row.score for row in quality_classifier.quality_scores(docs, labels).collect()}
    assert len(scores) == 602 and all(0 <= score <= 1 for score in scores.values())
    assert all((scores[i] > 0.5) == (i % 3 > 0) for i in range(1, 600, 2))
    assert {row.score for row in quality_classifier.quality_scores(docs, labels.limit(0)).collect()} == {0.5}
