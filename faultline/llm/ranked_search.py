"""Ranked search for the documents that match each of many queries best.

The index consists of blocks of documents. A block has, for each query term, its documents and their impacts,
and for pairs of terms from one query the largest joint impact on a document that holds both. At query time
(MaxScore) a query's terms are bounded pair by pair, which is tighter than one maximum for each term: terms
whose bounds together can't reach the best scores so far never suggest a document, and a document is left as
soon as its terms still to come can't lift it there. What is skipped so is proven not to be in the result.

A term that a query holds c times counts c times. Scores are integers: per term a weight that falls with the
number of documents holding it, times a value that grows with its count in the document and falls with length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.session import stored

# Letters and digits, and every byte of a character beyond ASCII.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
BLOCK = 8192
# Queries with more characters than this together are searched in several rounds.
ROUND_CHARS = 50_000_000

POSTINGS = "doc_id {}, n_terms long, terms array<int>, counts array<int>"
INDEX = "doc_ids array<{}>, terms array<int>, starts array<int>, docs array<int>, values array<int>, pairs array<int>, joint array<long>"

Query = list[tuple[int, int]]


def _count_terms(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Each document's length in terms, and the counts of those in the vocabulary."""
    for batch in batches:
        lengths, terms, counts = [], [], []
        for text in batch.column(1):
            found = TERM.findall((text.as_py() or b"").lower())
            held = {vocabulary[term]: count for term, count in Counter(found).items() if term in vocabulary}
            lengths.append(len(found))
            terms.append(list(held))
            counts.append(list(held.values()))
        yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(column, field.type) for column, field in zip((lengths, terms, counts), list(schema)[1:], strict=True)]], schema=schema)


def term_values(counts: np.ndarray, lengths: np.ndarray, documents: int, total_terms: int) -> np.ndarray:
    """What a term that stands `counts` times in a document of `lengths` terms is worth, before its weight."""
    pace = 75 + (25 * lengths * documents) // total_terms
    return (1_000_000_000 * counts) // (1000 * counts + 12 * pace)


def _build_blocks(batches: Iterator[pa.RecordBatch], weights: np.ndarray, pairs: list[tuple[int, int]], documents: int, total_terms: int, block: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Turns documents with their term counts into index blocks."""
    for batch in batches:
        for first in range(0, len(batch), block):
            part = batch.slice(first, block)
            terms, counts = (part.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
            sizes = pa.compute.list_value_length(part.column(2)).to_numpy()
            docs = np.repeat(np.arange(len(part)), sizes)
            values = term_values(counts, part.column(1).to_numpy()[docs], documents, total_terms)
            order = np.argsort(terms, kind="stable")
            terms, docs, values = terms[order], docs[order], values[order]
            held, starts = np.unique(terms, return_index=True)
            starts = np.append(starts, len(terms))
            places = {int(term): slice(*starts[i : i + 2]) for i, term in enumerate(held)}
            row = np.zeros(len(part), np.int64)
            shared, joint = [], []
            for number, (a, b) in enumerate(pairs):
                if a in places and b in places:
                    row[docs[places[a]]] = weights[a] * values[places[a]]
                    other = row[docs[places[b]]]
                    both = other > 0
                    joint.append(int((other + weights[b] * values[places[b]])[both].max(initial=0)))
                    shared.append(number)
                    row[docs[places[a]]] = 0
            columns = [part.column(0), held, starts, docs, values, np.array(shared), np.array(joint)]
            one = [pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), pa.array(column).cast(field.type.value_type)) for column, field in zip(columns, schema, strict=True)]
            yield pa.RecordBatch.from_arrays([column.cast(field.type) for column, field in zip(one, schema, strict=True)], schema=schema)


def term_pairs(query: Query, weights: np.ndarray) -> list[tuple[int, int]]:
    """The query's terms two by two, neighbours in weight; an odd one is left over."""
    terms = sorted((term for term, _ in query), key=lambda term: (weights[term], term))
    return [(min(pair), max(pair)) for pair in zip(terms[::2], terms[1::2], strict=False)]


class Block:
    """One block of the index, ready for queries."""

    def __init__(self, batch: pa.RecordBatch, row: int, weights: np.ndarray, pairs: list[tuple[int, int]]):
        self.doc_ids, terms, starts, docs, values, shared, joint = (column[row].values for column in batch.columns)
        starts, docs, values = starts.to_numpy(), docs.to_numpy(), values.to_numpy()
        self.postings = {term: (docs[a:b], weights[term] * values[a:b].astype(np.int64)) for term, a, b in zip(terms.to_pylist(), starts, starts[1:], strict=False)}
        self.most = {term: int(scores.max()) for term, (_, scores) in self.postings.items()}
        self.joint = {pairs[number]: most for number, most in zip(shared.to_pylist(), joint.to_pylist(), strict=True)}

    def bounds(self, query: Query, pairs: list[tuple[int, int]]) -> list[tuple[int, list[tuple[int, int]]]]:
        """Groups of one or two terms, each with the most that it can add to a score; smallest first."""
        counts = {term: count for term, count in query if term in self.postings}
        groups = []
        for pair in pairs:
            if pair in self.joint:
                a, b = ((term, counts.pop(term)) for term in pair)
                alone = [count * self.most[term] for term, count in (a, b)]
                times = min(a[1], b[1])
                # Both terms `times` times, and the rest of the more frequent one; or one of them without the other.
                together = self.joint[pair] and times * self.joint[pair] + sum((count - times) * self.most[term] for term, count in (a, b))
                groups.append((max(together, *alone), [a, b]))
        groups += [(count * self.most[term], [(term, count)]) for term, count in counts.items()]
        return sorted(groups)

    def search(self, query: Query, pairs: list[tuple[int, int]], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of all documents that score `least` or more, which is at least 1."""
        groups = self.bounds(query, pairs)
        reach = np.cumsum([0] + [bound for bound, _ in groups])
        split = int(np.searchsorted(reach[1:], least))  # groups before it can't reach `least` together
        scores = np.zeros(len(self.doc_ids), np.int64)
        for _, terms in groups[split:]:
            for term, count in terms:
                docs, values = self.postings[term]
                scores[docs] += count * values
        found = np.flatnonzero(scores)
        for i in range(split, -1, -1):
            found = found[scores[found] + reach[i] >= least]
            if i and len(found):
                for term, count in groups[i - 1][1]:
                    docs, values = self.postings[term]
                    places = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                    scores[found] += count * values[places] * (docs[places] == found)
        return found, scores[found]


def _search_blocks(batches: Iterator[pa.RecordBatch], queries: list[Query], weights: np.ndarray, pairs: list[tuple[int, int]], most: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The best documents of each query among the blocks of a task."""
    pairs_of = [term_pairs(query, weights) for query in queries]
    best: list[list[tuple[int, object]]] = [[] for _ in queries]
    for batch in batches:
        for row in range(len(batch)):
            block = Block(batch, row, weights, pairs)
            for number, query in enumerate(queries):
                own = best[number]
                found, scores = block.search(query, pairs_of[number], -own[-1][0] if len(own) == most else 1)
                if len(found) > most:
                    keep = scores >= np.partition(scores, -most)[-most]
                    found, scores = found[keep], scores[keep]
                own += zip((-scores).tolist(), block.doc_ids.take(pa.array(found)).to_pylist(), strict=True)
                own.sort(key=lambda hit: (hit[0], hit[1] is not None, hit[1]) if hit[1] is not None else (hit[0], False, 0))
                del own[most:]
    rows = [(number, doc_id, -score) for number, own in enumerate(best) for score, doc_id in own]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def _schema(df: DataFrame, ddl: str) -> tuple[str, pa.Schema]:
    ddl = ddl.format(df.schema["doc_id"].dataType.simpleString())
    return ddl, df.sparkSession.createDataFrame([], ddl).toArrow().schema


def _search_round(docs: DataFrame, items: list[tuple], most: int, block: int) -> DataFrame:
    """Hits of some queries, given as (number, text): number, rank, doc_id, score."""
    spark = docs.sparkSession
    found = [Counter(TERM.findall(text.encode().lower())) for _, text in items]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*found)))}
    queries = [[(vocabulary[term], count) for term, count in terms.items()] for terms in found]

    ddl, counts_schema = _schema(docs, POSTINGS)
    counted = stored(docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(lambda batches: _count_terms(batches, vocabulary, counts_schema), ddl), "term-counts")
    documents, total_terms = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(held) + 1))) for held in holders], np.int64)
    pairs = sorted({pair for query in queries for pair in term_pairs(query, weights)})

    ddl, index_schema = _schema(docs, INDEX)
    index = stored(counted.where("size(terms) > 0").mapInArrow(lambda batches: _build_blocks(batches, weights, pairs, documents, total_terms, block, index_schema), ddl), "search-index")
    ddl, hits_schema = _schema(docs, "query int, doc_id {}, score long")
    hits = index.mapInArrow(lambda batches: _search_blocks(batches, queries, weights, pairs, most, hits_schema), ddl)
    numbers = spark.createDataFrame([(i, number) for i, (number, _) in enumerate(items)], "query int, number long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= most).join(F.broadcast(numbers), "query").drop("query")


def best_documents(docs: DataFrame, queries: DataFrame, most: int = 20, block: int = BLOCK) -> DataFrame:
    """The `most` best documents of each query: item_id, rank, doc_id, score.

    `docs` has doc_id and text, `queries` item_id and text; other columns are ignored. Null texts hold no term,
    and a query or document without terms has no hits. Only scores above 0 count; equal ones rank by ascending
    doc_id, null first. Queries equal in id and text count once; different texts under one id are ranked apart.
    Queries go to every task, at most ROUND_CHARS characters in one round; each round reads all documents. An index
    block holds up to `block` documents.
    """
    asked = stored(queries.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct().withColumn("number", F.monotonically_increasing_id()), "queries")
    size = asked.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    rounds = size // ROUND_CHARS + 1
    hits = None
    for turn in range(rounds):
        items = [tuple(row) for row in asked.where(F.pmod(F.xxhash64("number"), F.lit(rounds)) == turn).select("number", "text").collect()]
        more = _search_round(docs, items, most, block)
        hits = more if hits is None else hits.union(more)
    return hits.join(asked.select("number", "item_id"), "number").select("item_id", "rank", "doc_id", "score")
