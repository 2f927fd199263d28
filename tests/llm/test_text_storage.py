import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from faultline.llm import token_files, warc
from faultline.session import scratch_dir

# Made-up texts with white space and strings that tokenizers treat in special ways.
TEXTS = [
    "plain words, and more words",
    "",
    None,
    "  two blanks  inside \n\n lines\t\ttabs ",
    "no break   em    mixed",
    "it's <|endoftext|> we're 'll",
    "Grüße, 東京 🙂🙂",
    "ab " * 3000,
    "blank lines at the end\n\n",
    "and before a control token\n\n<|endoftext|>12ab3, it's_x",
    "plain words, and more words",
]


def test_token_shards_return_every_id(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    tokenizer, folder = Tokenizer.from_file(path), scratch_dir(spark, "shards")
    docs = spark.createDataFrame([(i * 3, text, i) for i, text in enumerate(TEXTS)], "doc_id long, text string, start long")
    token_files.write_shards(docs.repartition(4), folder, path, shard_ids=500)
    got = {row.doc_id: row for row in token_files.read_shards(spark, folder).collect()}
    start = 0
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        row = got[i * 3]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_any_document_can_be_expanded_alone():
    rng = np.random.default_rng(1)
    parts = [rng.choice([3, 3, 3, 5, 9], size) for size in (1, 400, 3, 2000, 1)]
    offsets = np.concatenate([[0], np.cumsum([len(part) for part in parts])])
    symbols, symbol_offsets, rules, lengths, bases = token_files.compress(np.concatenate(parts), offsets, 10)
    assert len(symbols) < 1000
    for part, first, last in zip(parts, symbol_offsets[:-1], symbol_offsets[1:], strict=True):
        own = symbols[first:last]
        assert (token_files.expand(own, rules, bases) == part).all()
        assert np.where(own < 10, 1, lengths[np.maximum(own.astype(int) - 10, 0)]).sum() == len(part)


def test_archives_hold_each_payload_once(spark):
    body = "<html>" + "same text " * 300
    rows = [(5, "http://a/5", body), (2, None, body), (9, "http://a/9\r\nX: y", body), (7, "http://a/7", None), (3, "", ""), (4, "http://a/4", "Grüße")]
    rows += [(i, f"http://a/{i}", f"page {i} {body}") for i in range(100, 140)]
    pages = spark.createDataFrame([(*row, "x") for row in rows], "page_id long, url string, html string, refers_to string")
    archives = warc.write_archives(pages.repartition(3), scratch_dir(spark, "warc"), archive_bytes=60_000).cache()
    got = {row.page_id: row for row in warc.read_archives(spark, archives).collect()}
    assert len(got) == len(rows) and not any(row.error for row in got.values())
    assert {key: row.refers_to for key, row in got.items() if row.record_type == "revisit"} == {5: 2, 9: 2, 7: 3}
    for key, _, html in rows:
        content = (html or "").encode()
        assert got[key].payload_bytes == len(content)
        assert got[key].payload == (None if got[key].refers_to is not None else content)


def test_damaged_records_are_told_from_valid_ones():
    data = warc.record(1, "http://a", b"text", "372ea08cab33e71c02c651dbc83a474d32c676ea", None)
    assert warc.parse(data)["payload"] == b"text"
    # Deliberately corrupted copies of the record.
    for broken in (data[:-1], data.replace(b"text\r", b"tent\r"), data.replace(b"WARC-Date", b"Date"), b"junk"):
        with pytest.raises(ValueError):
            warc.parse(broken)
