"""Near texts are found as by comparing all pairs, odd and very long texts included."""

import random

from faultline.operators.near_texts import near_pairs
from tests.test_vehicle_days import broadcast_days


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_equals_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("AB1") for _ in range(rng.randint(0, 9))) for _ in range(120)]
    left = [*words[:60], "", "A", "AÉ", "AAAA" * 2000]
    right = [*words[60:], "", "É", "AÉÉ"]
    sides = [spark.createDataFrame(list(enumerate(side)), "id int, text string") for side in (left, right)]
    for distance in (0, 1, 2):
        want = {(i, j, d) for i, a in enumerate(left) if len(a) < 99 for j, b in enumerate(right) if (d := edits(a, b)) <= distance}
        got = [tuple(r) for r in near_pairs(*sides, distance).collect()]
        assert len(got) == len(set(got)) and set(got) == want


def test_no_texts(spark):
    some = spark.createDataFrame([(1, "A"), (2, None)], "id int, text string")
    assert near_pairs(some, some.limit(0)).isEmpty()
    assert near_pairs(some.limit(0), some).isEmpty()


def test_keys_are_not_broadcast(spark):
    texts = spark.range(1000).selectExpr("id", "lpad(id, 17, 'A') AS text")
    assert not broadcast_days(near_pairs(texts, texts))
