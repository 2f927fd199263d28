import re
from collections import Counter

from pyspark.sql import functions as F

from faultline.llm import quality_rules

CLEAN = " ".join(f"word{i} plain" for i in range(40))
TEXTS = [
    (1, CLEAN),
    (2, None),
    (3, ""),
    (4, "again and again " * 40),
    (5, "line one\nline one\n\nline one\nother " + CLEAN),
    (6, " ".join(f"w{i}###" for i in range(80))),
    (7, CLEAN.upper()),
    (7, CLEAN.upper()),
    (None, "Ünïcödé " + CLEAN),
]


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if line.strip()]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def ledger(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").withColumn("n_words", F.lit("a clashing name"))
    return quality_rules.rule_ledger(docs)


def test_measures_match_a_word_by_word_count(spark):
    for row in ledger(spark).collect():
        got = tuple(row.ledger[name] for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
        assert got == expected(row.text)
        assert row.n_words == "a clashing name"


def test_policies_read_the_stored_bits(spark):
    rows = ledger(spark).select("doc_id", quality_rules.passes("ledger.failed_rules", 1).alias("v1"), quality_rules.passes("ledger.failed_rules").alias("v2")).collect()
    assert len(rows) == len(TEXTS)
    assert {row.doc_id for row in rows if row.v1} == {1, 5, 6, 7, None}
    assert {row.doc_id for row in rows if row.v2} == {1, 5, None}


def test_ablation_counts_documents_that_one_rule_rejects(spark):
    effects = {row.rule: (row.n_failed, row.n_only_this) for row in quality_rules.ablation(ledger(spark)).collect()}
    assert effects["few_words"] == (2, 2)
    assert effects["repeated_words"] == (1, 1)
    assert effects["capitals"] == (2, 2)
    empty = quality_rules.ablation(ledger(spark).limit(0)).collect()
    assert [row.n_failed for row in empty] == [0] * len(quality_rules.RULES)
