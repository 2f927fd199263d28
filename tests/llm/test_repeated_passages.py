import random

import numpy as np
import pytest

from faultline.llm.repeated_passages import _stretches, compact_windows, repeated_passages


def test_compact_windows_are_the_widest_with_their_minimum():
    ranks = np.random.default_rng(3).integers(0, 1 << 62, 300, dtype=np.uint64)
    offsets = np.array([0, 120, 120, 125, 300])
    got = set(zip(*(each.tolist() for each in compact_windows(ranks, offsets, 8)), strict=True))
    expected = set()
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        for centre in range(start, end):
            first, last = centre, centre
            while first > start and ranks[first - 1] > ranks[centre]:
                first -= 1
            while last < end - 1 and ranks[last + 1] > ranks[centre]:
                last += 1
            if last - first + 1 >= 8:
                expected.add((first, centre, last))
    assert got == expected


def test_shared_passages_are_found_where_they_stand(spark):
    rng = random.Random(8)
    words = lambda n: [f"w{rng.randrange(10**7)}" for _ in range(n)]
    passage, short, edited = words(60), words(40), words(120)
    changed = list(edited)
    changed[50] = "changed"
    rows = [
        (1, words(30) + passage + words(20)),
        (2, words(500) + [word.upper() for word in passage]),
        (3, passage + words(100)),
        (4, words(80) + short),
        (5, short + words(80)),
        (6, edited + words(9)),
        (7, words(11) + changed),
        (8, words(300)),
        (9, passage * 0),
    ]
    docs = spark.createDataFrame([(key, " ".join(text)) for key, text in rows] + [(10, None), (None, " ".join(passage))], "doc_id long, text string")
    got = {(row.doc_id, row.first_word, row.last_word, row.earliest_doc) for row in repeated_passages(docs).collect()}
    assert got == {(1, 30, 89, 1), (2, 500, 559, 1), (3, 0, 59, 1), (6, 0, 119, 6), (7, 11, 130, 6)}
    assert repeated_passages(docs.limit(0)).count() == 0


@pytest.mark.parametrize("words", [50, 60, 70])
def test_one_changed_word_at_any_place_keeps_a_passage(words):
    for place in range(words):
        same = np.zeros(words + 200, bool)
        same[100 : 100 + words - 4] = True
        same[max(100, 100 + place - 4) : 100 + place + 1] = False
        ((first, last),) = _stretches(same, 46, 80)
        assert last - first >= 46 and not same[:first].any() and not same[last:].any()


def _words(rng: random.Random, n: int) -> list[str]:
    return [f"w{rng.randrange(10**7)}" for _ in range(n)]


def _found(spark, rows: dict[int, list[str]]) -> set[tuple[int, int, int]]:
    docs = spark.createDataFrame([(key, " ".join(text)) for key, text in rows.items()], "doc_id long, text string")
    return {(row.doc_id, row.first_word, row.last_word) for row in repeated_passages(docs).collect()}


def test_changed_words_never_hide_a_passage(spark):
    rng, rows = random.Random(1), {}
    for place in range(50):
        passage = _words(rng, 50)
        rows[2 * place] = _words(rng, 20) + passage + _words(rng, 20)
        rows[2 * place + 1] = _words(rng, 30) + passage[:place] + ["changed"] + passage[place + 1 :] + _words(rng, 20)
    assert {doc_id for doc_id, _, _ in _found(spark, rows)} == set(rows)


def test_common_phrases_of_earlier_documents_hide_no_passage(spark):
    rng = random.Random(2)
    passage = _words(rng, 60)
    # Each earlier document has a part of the passage that is too short to count.
    rows = {start: _words(rng, 50) + passage[start : start + 30] + _words(rng, 50) for start in range(0, 31, 3)}
    rows |= {100: _words(rng, 70) + passage, 101: passage + _words(rng, 70)}
    assert _found(spark, rows) == {(100, 70, 129), (101, 0, 59)}


def test_common_phrases_of_earlier_documents_hide_no_changed_passage(spark):
    rng = random.Random(5)
    passage = _words(rng, 60)
    # Every phrase that the last two documents share stands in earlier ones, too, in parts too short to count.
    rows = {start: _words(rng, 50) + passage[start : start + 30] + _words(rng, 50) for start in range(0, 31, 3)}
    rows |= {100: _words(rng, 70) + passage, 101: passage[:30] + ["changed"] + passage[31:] + _words(rng, 70)}
    assert _found(spark, rows) == {(100, 70, 129), (101, 0, 59)}


def test_every_copy_in_a_text_is_found(spark):
    rng = random.Random(3)
    passage = _words(rng, 60)
    twice = _words(rng, 10) + passage + _words(rng, 100) + passage
    assert _found(spark, {1: passage + _words(rng, 9), 2: twice}) == {(1, 0, 59), (2, 10, 69), (2, 170, 229)}
    assert _found(spark, {1: twice, 2: passage + _words(rng, 9)}) == {(1, 10, 69), (1, 170, 229), (2, 0, 59)}


def test_added_words_do_not_split_a_passage(spark):
    rng = random.Random(4)
    passage = _words(rng, 80)
    rows = {1: _words(rng, 30) + passage + _words(rng, 30), 2: _words(rng, 40) + passage[:40] + ["added"] + passage[40:] + _words(rng, 30)}
    assert _found(spark, rows) == {(1, 30, 109), (2, 40, 120)}
