import re

import numpy as np
import pyarrow as pa

from faultline.llm.word_arrays import shingles, texts

ODD_TEXTS = ["", None, "one", " lead and trail ", "tab\tnew\nline\x0bfeed\x0c\r", "no break stays", "Ünï cödé wörds", "a" * 5000, "x y " * 700]


def test_words_are_runs_of_bytes_between_ascii_blanks():
    found = []
    for part in texts(pa.array(ODD_TEXTS), chunk_bytes=100):
        starts, ends, offsets = part.words()
        data = part.bytes.tobytes()
        for first, last in zip(offsets[:-1], offsets[1:], strict=True):
            found.append([data[a:b].decode() for a, b in zip(starts[first:last], ends[first:last], strict=True)])
    assert found == [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in ODD_TEXTS]


def test_equal_words_hash_alike_in_every_chunk_and_case_can_be_folded():
    column = pa.array(["same other", "x" * 300, "SAME", "same"])
    hashes = [part.word_hashes(fold_case=True) for part in texts(column, chunk_bytes=20)]
    words = [own[a:b] for own, offsets in hashes for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    assert words[0][0] == words[2][0] == words[3][0] != words[0][1]


def test_sliced_columns_start_at_their_own_first_text():
    column = pa.array(["first", "second third", "fourth"]).slice(1)
    (part,) = texts(column)
    assert part.bytes.tobytes() == b"second thirdfourth"


def test_shingles_depend_on_order_and_on_every_word():
    words = np.arange(6, dtype=np.uint64)
    assert len(shingles(words, 3)) == 4 and not len(shingles(words[:2], 3))
    assert len({*shingles(words, 2).tolist(), *shingles(words[::-1].copy(), 2).tolist()}) == 10
