"""Document quality scores from boosted trees over statistics of the text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from faultline.llm import boosted_trees
from faultline.llm.quality_rules import _count, measure
from faultline.llm.word_arrays import Texts, texts
from faultline.session import stable

STATISTICS = (
    "log_words",
    "word_length",
    "symbols",
    "duplicate_lines",
    "repeated_words",
    "words_per_line",
    "capitals",
    "punctuation",
    "digits",
    "exclamations",
    "bars",
)

IS_PUNCTUATION = np.zeros(256, bool)
IS_PUNCTUATION[list(b".,;:!?'\"()-")] = True


def _statistics(part: Texts) -> np.ndarray:
    """STATISTICS of each text, mostly as shares of its words; all 0 for a text without words."""
    words, characters, symbols, duplicate_lines, repeated, lines, capitals = (np.asarray(each, float) for each in measure(part))
    data, offsets = part.bytes, part.offsets
    per_word = np.maximum(words, 1)
    return np.stack(
        [
            np.log1p(words),
            characters / per_word,
            symbols / per_word,
            duplicate_lines / np.maximum(lines, 1),
            repeated / per_word,
            words / np.maximum(lines, 1),
            capitals / np.maximum(characters, 1),
            _count(IS_PUNCTUATION[data], offsets) / per_word,
            _count((data >= ord("0")) & (data <= ord("9")), offsets) / np.maximum(characters, 1),
            _count(data == ord("!"), offsets) / per_word,
            _count(data == ord("|"), offsets) / per_word,
        ],
        axis=1,
    )


@F.arrow_udf(ArrayType(DoubleType()))
def text_statistics(column: pa.Array) -> pa.Array:
    """STATISTICS of each text as an array; null counts as empty."""
    rows = np.concatenate([np.zeros((0, len(STATISTICS))), *map(_statistics, texts(column))])
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * len(STATISTICS), pa.array(rows.ravel()))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))


def quality_scores(docs: DataFrame, labels: DataFrame, max_rows: int = 50_000, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of `docs`: doc_id and score, the probability that its quality label is 1.

    `labels` has doc_id and quality; rows with a null in either are left out. The trees are fitted on at
    most `max_rows` labelled documents, taken in the order of a hash of doc_id. Only those statistics
    reach the driver. Repeated rows score alike, null and empty texts get the score of a text without
    words, and without any labels all scores are 0.5. Other columns are ignored.
    """
    measured = stable(docs.select(F.col(key).alias("doc_id"), text_statistics(F.col(text)).alias("statistics")))
    labelled = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sample = measured.join(labelled, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).select("statistics", "quality").toArrow().combine_chunks()
    rows = _matrix(sample["statistics"].combine_chunks()) if len(sample) else np.zeros((0, len(STATISTICS)))
    trees = boosted_trees.fit(rows, sample["quality"].to_numpy().astype(float))

    @F.arrow_udf("double")
    def score(statistics: pa.Array) -> pa.Array:
        return pa.array(trees.predict(_matrix(statistics)))

    return measured.select("doc_id", score("statistics").alias("score"))
