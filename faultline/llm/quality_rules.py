"""Rule ledger: every quality rule is evaluated once per document and its failure kept as one bit.

Policies are masks over those bits, so a new policy version, or the question what a rule costs, is
answered from the stored ledger without reading a text again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from faultline.llm.word_arrays import Texts, shingles, texts

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")

# Bit position, and the condition under which a document fails. Ratios are multiplied out, so that an
# empty document divides by nothing.
RULES = {
    "few_words": (0, "n_words < 50"),
    "repeated_words": (1, "100 * n_repeat_words > 50 * n_words"),
    "symbols": (2, "100 * n_symbols > 20 * n_words"),
    "capitals": (3, "100 * n_capitals > 40 * word_chars"),
    "duplicate_lines": (4, "100 * n_dup_lines > 50 * n_lines"),
    "long_words": (5, "word_chars > 20 * n_words"),
}

BASE_RULES = ("few_words", "repeated_words")

# A policy version names the rules that reject a document. Published versions stay as they are.
POLICIES = {
    1: BASE_RULES,
    2: tuple(RULES),
}

IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True


def mask(rules: tuple[str, ...]) -> int:
    """The bits of some rules as one integer."""
    return sum(1 << RULES[name][0] for name in rules)


def _count(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each text."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[offsets])


def _in_group(keys: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether its group holds it more than once, and whether it came earlier there."""
    order = np.lexsort((keys, groups))
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = (keys[order][1:] == keys[order][:-1]) & (groups[order][1:] == groups[order][:-1])
    repeated, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    repeated[order], later[order] = same[:-1] | same[1:], same[:-1]
    return repeated, later


def measure(part: Texts) -> list[np.ndarray]:
    """The values of MEASURES for some texts."""
    starts, ends, offsets = part.words()
    data = part.bytes
    covered = np.zeros(len(data) + 1, np.int8)
    covered[starts] += 1
    covered[ends] -= 1
    in_word = np.cumsum(covered[:-1], dtype=np.int8) > 0 if len(data) else np.zeros(0, bool)
    # A word that ends where the next text's first word begins leaves no gap, and none is needed.
    characters = _count(in_word & ((data & 0xC0) != 0x80), part.offsets)

    newlines = np.append(np.flatnonzero(data == 10), len(data))
    line_starts = np.union1d(part.offsets[:-1], newlines[:-1] + 1)
    line_starts = line_starts[line_starts < len(data)]
    owner = np.searchsorted(part.offsets, line_starts, "right") - 1
    line_ends = np.minimum(newlines[np.searchsorted(newlines, line_starts)], part.offsets[owner + 1])
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    owner = owner[worded]
    _, seen_before = _in_group(part.span_hashes(line_starts[worded], line_ends[worded]), owner)

    words = part.span_hashes(starts, ends)
    text_of_word = np.repeat(np.arange(len(part)), np.diff(offsets))
    windows = np.flatnonzero(text_of_word[2:] == text_of_word[:-2])
    repeated, _ = _in_group(shingles(words, 3)[windows], text_of_word[windows])
    in_repeat = np.zeros(len(words), bool)
    for shift in range(3):
        in_repeat[windows[repeated] + shift] = True

    texts_count = len(part)
    return [
        np.diff(offsets),
        characters,
        _count(IS_SYMBOL[data], part.offsets),
        np.bincount(owner[seen_before], minlength=texts_count),
        _count(in_repeat, offsets),
        np.bincount(owner, minlength=texts_count),
        _count((data >= ord("A")) & (data <= ord("Z")), part.offsets),
    ]


@F.arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def text_measures(column: pa.Array) -> pa.Array:
    """MEASURES of each text; null and empty texts measure 0 throughout."""
    parts = [measure(part) for part in texts(column)]
    columns = [np.concatenate(values).astype(np.int64) for values in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(values) for values in columns], names=MEASURES)


def rule_ledger(docs: DataFrame, text: str = "text", into: str = "ledger") -> DataFrame:
    """`docs` with a struct column `into`: the measurements and `failed_rules`, a bit for each failed rule.

    Every row is kept, repeated ones too. Null text counts as empty and fails few_words. Other columns
    pass through whatever their names; a column that is already called `into` is replaced.
    """
    measured = docs.withColumn(into, text_measures.asNondeterministic()(F.col(text)))
    bits = F.lit(0).cast("long")
    for bit, condition in RULES.values():
        for name in MEASURES:
            condition = _qualified(condition, name, into)
        bits = bits.bitwiseOR(F.when(F.expr(condition), F.lit(1 << bit).cast("long")).otherwise(F.lit(0).cast("long")))
    return measured.withColumn(into, F.col(into).withField("failed_rules", bits))


def _qualified(condition: str, name: str, into: str) -> str:
    return " ".join(f"`{into}`.{name}" if token == name else token for token in condition.split(" "))


def passes(ledger_bits: str, version: int = max(POLICIES)):
    """Whether a document passes a policy version, from its stored bits."""
    return F.col(ledger_bits).bitwiseAND(F.lit(mask(POLICIES[version])).cast("long")) == 0


def ablation(ledger: DataFrame, bits: str = "ledger.failed_rules", version: int = max(POLICIES)) -> DataFrame:
    """What each rule of a policy does: one row per rule with the documents that fail it, and those that
    only it rejects and that would stay without it.

    Works on the stored bits: documents are first counted by bit pattern, of which there are few.
    An empty ledger gives zeros.
    """
    enabled = mask(POLICIES[version])
    patterns = ledger.select(F.col(bits).bitwiseAND(F.lit(enabled).cast("long")).alias("failed")).groupBy("failed").count()
    sums = []
    for name in POLICIES[version]:
        own = F.lit(1 << RULES[name][0]).cast("long")
        fails = F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(own) != 0, F.col("count"))), F.lit(0))
        alone = F.coalesce(F.sum(F.when(F.col("failed") == own, F.col("count"))), F.lit(0))
        sums.append(F.struct(F.lit(name).alias("rule"), fails.alias("n_failed"), alone.alias("n_only_this")))
    return patterns.agg(F.array(*sums).alias("rules")).select(F.inline("rules"))
