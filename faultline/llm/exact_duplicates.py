"""Exact duplicates by Grace hashing: records are dealt into buckets until the texts of a bucket fit in memory.

Every bucket is read once against a table that compares whole texts. What a full table can't take is dealt
again under another hash. Copies that one task of the scan meets are merged before any text moves, so a text
that makes up much of the collection reaches its bucket once for each task, not once for each copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from faultline.session import stored

# Memory for the texts of one table, and what an entry takes besides its text.
TABLE_BYTES = 64 << 20
ENTRY_BYTES = 250
# More buckets than this are reached in two steps, by way of tables that hold some of them each.
MOST_BUCKETS = 10_000
OUT_BYTES = 8 << 20


class CopyTable:
    """Distinct texts with the number of their copies and the copy that stays.

    A Python dict is an open-addressing table that compares whole keys where hashes agree.
    """

    def __init__(self, most_bytes: int):
        self.room = most_bytes
        self.places: dict[bytes, int] = {}
        self.copies: list[int] = []
        self.best: list[tuple] = []

    def add(self, text: bytes, copies: int, best: tuple) -> int | None:
        """The text's place in the table, or None if it is new and the table is full."""
        place = self.places.get(text)
        if place is None:
            if self.room <= 0:
                return None
            self.room -= len(text) + ENTRY_BYTES
            place = self.places[text] = len(self.copies)
            self.copies.append(copies)
            self.best.append(best)
        else:
            self.copies[place] += copies
            self.best[place] = max(self.best[place], best)
        return place


def _rank(doc_id) -> tuple:
    """Orders ids, null first."""
    return (doc_id is not None, 0 if doc_id is None else doc_id)


def _batches(schema: pa.Schema, columns: dict[str, list]) -> Iterator[pa.RecordBatch]:
    """Rows in batches of a few megabytes; columns that aren't given are null."""
    rows, texts = len(columns["entry"]), columns.get("text")
    first = size = 0
    for end in range(1, rows + 1):
        size += 100 + (len(texts[end - 1]) if texts else 0)
        if size >= OUT_BYTES or end == rows:
            yield pa.RecordBatch.from_arrays([pa.array(columns[f.name][first:end], f.type) if f.name in columns else pa.nulls(end - first, f.type) for f in schema], schema=schema)
            first, size = end, 0


def _standing(best: list[tuple]) -> dict[str, list]:
    """Columns for the copies that stay."""
    return {"best_id": [doc_id if known else None for known, doc_id, _ in best], "best_row": [row for *_, row in best]}


def _merge_local(batches: Iterator[pa.RecordBatch], schema: pa.Schema, table_bytes: int) -> Iterator[pa.RecordBatch]:
    """A row for every record, with the entry that it went to, and a row with the text for every entry."""
    row = first = TaskContext.get().partitionId() << 40
    table = CopyTable(table_bytes)
    for batch in batches:
        records: dict[str, list] = {"row": [], "doc_id": [], "sha256": [], "entry": []}
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if table.room <= 0:
                yield from _entries(table, first, schema)
                first += len(table.copies)
                table = CopyTable(table_bytes)
            text = (text.as_py() or b"").lower()
            place = table.add(text, 1, (*_rank(doc_id), row))
            for column, value in zip(records.values(), (row, doc_id, hashlib.sha256(text).digest(), first + place), strict=True):
                column.append(value)
            row += 1
        yield from _batches(schema, records)
    yield from _entries(table, first, schema)


def _entries(table: CopyTable, first: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """What a table holds; its entries are numbered from `first`."""
    numbers = list(range(first, first + len(table.copies)))
    return _batches(schema, {"entry": numbers, "copies": table.copies, "text": list(table.places), **_standing(table.best)})


def _match(batches: Iterator[pa.RecordBatch], schema: pa.Schema, table_bytes: int) -> Iterator[pa.RecordBatch]:
    """All copies of each entry's text in the bucket; entries that the full table can't take keep their text."""
    table = CopyTable(table_bytes)
    entries, places = [], []
    for batch in batches:
        left = []
        numbers, copies, ids, rows = (batch.column(name).to_pylist() for name in ("entry", "copies", "best_id", "best_row"))
        for i, text in enumerate(batch.column("text")):
            place = table.add(text.as_py(), copies[i], (*_rank(ids[i]), rows[i]))
            if place is None:
                left.append(i)
            else:
                entries.append(numbers[i])
                places.append(place)
        if left:
            yield batch.select(schema.names).take(pa.array(left))
    yield from _batches(schema, {"entry": entries, "copies": [table.copies[p] for p in places], **_standing([table.best[p] for p in places])})


def _resolve(entries: DataFrame, table_bytes: int, most_buckets: int, depth: int = 0) -> list[DataFrame]:
    """The entries without their texts, each with the copies of all entries that share its text.

    Every pass over a bucket settles at least one of its texts, so this ends.
    """
    total = entries.agg(F.sum(F.octet_length("text") + ENTRY_BYTES)).first()[0]
    if total is None:
        return []
    place = F.xxhash64(F.lit(depth), "text")
    parts = [entries]
    buckets = 2 * total // table_bytes + 1
    if buckets > most_buckets:
        count = -(-buckets // most_buckets)
        spilled = stored(entries.withColumn("part", F.pmod(place, F.lit(count))), "copies-spilled", "part")
        parts = [spilled.where(F.col("part") == part).drop("part") for part in range(count)]
        buckets, depth = most_buckets, depth + 1
        place = F.xxhash64(F.lit(depth), "text")
    buckets = max(buckets, int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    schema, done = to_arrow_schema(entries.schema), []
    for part in parts:
        matched = part.repartition(buckets, place).mapInArrow(lambda batches: _match(batches, schema, table_bytes), entries.schema)
        matched = stored(matched, "copies-matched")
        done += [matched.where("text IS NULL"), *_resolve(matched.where("text IS NOT NULL"), table_bytes, most_buckets, depth + 1)]
    return done


def exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES, most_buckets: int = MOST_BUCKETS) -> DataFrame:
    """Per row of `docs` (doc_id, text) the copy of its text that stays: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal if they are identical after A-Z became lower case; null counts as empty. The row with the
    largest doc_id stays, null being the smallest. Of rows that also share the doc_id, any one stays, and
    `kept` is true for that one only. Other columns are ignored; an empty table gives an empty result.
    `table_bytes` bounds the memory of a task, not the size of a group or of a bucket.
    """
    long = LongType()
    entry = [StructField("entry", long), StructField("copies", long), StructField("best_id", docs.schema["doc_id"].dataType), StructField("best_row", long), StructField("text", BinaryType())]
    record = [StructField("row", long), StructField("doc_id", docs.schema["doc_id"].dataType), StructField("sha256", BinaryType())]
    merged_schema = StructType(record + entry)
    schema = to_arrow_schema(merged_schema)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    merged = stored(texts.mapInArrow(lambda batches: _merge_local(batches, schema, table_bytes), merged_schema), "copies-merged")

    names = [field.name for field in entry]
    resolved = _resolve(merged.where("text IS NOT NULL").select(names), table_bytes, most_buckets)
    found = merged.where("text IS NOT NULL").select(names).limit(0)
    for part in resolved:
        found = found.union(part)
    rows = merged.where("row IS NOT NULL").select("row", "doc_id", "sha256", "entry")
    return rows.join(found.drop("text"), "entry").select(
        "doc_id",
        F.col("best_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("row") == F.col("best_row")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )
