"""Near-duplicate documents by circulant MinHash, with exact Jaccard verification.

Two permutations make a whole signature: the first scatters a shingle, the second, shifted by one place
for each further coordinate, ranks it. Bands of the signature lead to candidates, whose links are
confirmed on the full shingle sets.

A group of copies may hold a large part of all rows. Documents with equal shingle sets are therefore
merged first, and larger groups are compared in blocks of bounded size, each of which reports no more
links than it has members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.components import connected_components
from faultline.llm.word_arrays import mix, shingles, texts
from faultline.session import stable

# 32 bands of 4 coordinates miss a pair of Jaccard similarity 0.8 with a chance of 5e-8. Candidates go on
# if half their coordinates agree, which such a pair falls short of with a chance below 1e-13.
HASHES, BANDS = 128, 32
LIKELY = 0.5
PLACES_LOG2 = 20
BLOCK_MEMBERS, BLOCK_SHINGLES = 1024, 1 << 19
BROADCAST_ROWS = 1_000_000


def shifted_ranks() -> np.ndarray:
    """The ranks of each place under the second permutation and its shifts, as a view of a small array."""
    ranks = np.random.Generator(np.random.PCG64(5)).permutation(1 << PLACES_LOG2).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[: HASHES - 1]]), HASHES)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text with fewer words has one shingle, all of it."""
    for part in texts(column):
        words, offsets = part.word_hashes(fold_case=True)
        runs = shingles(words, size)
        for first, last in zip(offsets[:-1], offsets[1:], strict=True):
            if last - first >= size:
                yield np.unique(runs[first : last - size + 1])
            else:
                yield shingles(words[first:last], last - first) if last > first else np.zeros(0, np.uint64)


def signature(shingle_set: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The circulant MinHash coordinates of a set that isn't empty."""
    places = (shingle_set >> np.uint64(64 - PLACES_LOG2)).astype(np.int64)
    least = ranks[places[:2048]].min(axis=0)
    for i in range(2048, len(places), 2048):
        np.minimum(least, ranks[places[i : i + 2048]].min(axis=0), out=least)
    return least


def sketch(text: Column, size: int) -> Column:
    """Struct of n_shingles, digest (of the set), bands (keys of its buckets) and bytes (a byte a coordinate)."""
    band_salt = np.arange(BANDS, dtype=np.uint64)

    @F.arrow_udf("struct<n_shingles: long, digest: binary, bands: array<long>, bytes: binary>")
    def sketches(column: pa.Array) -> pa.Array:
        counts, digests, bands, coordinates = [], [], [], []
        ranks = shifted_ranks()
        for shingle_set in shingle_sets(column, size):
            counts.append(len(shingle_set))
            digests.append(hashlib.blake2b(shingle_set.tobytes(), digest_size=16).digest())
            if len(shingle_set):
                least = signature(shingle_set, ranks)
                rows = least.reshape(BANDS, -1).astype(np.uint64)
                keys = band_salt
                for i in range(rows.shape[1]):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, i])
                bands.append(keys.view(np.int64))
                coordinates.append(least.astype(np.uint8).tobytes())
            else:
                bands.append(None)
                coordinates.append(None)
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(coordinates, pa.binary())],
            names=["n_shingles", "digest", "bands", "bytes"],
        )

    return sketches(text)


def _labels(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row of its connected part."""
    labels = np.arange(len(linked))
    while True:
        near = np.where(linked, labels, len(labels)).min(axis=1)
        near = np.minimum(near, labels)
        near = near[near]
        if (near == labels).all():
            return labels
        labels = near


def _likely(coordinates: list[bytes]) -> np.ndarray:
    """Which signatures agree in enough coordinates."""
    rows = np.frombuffer(b"".join(coordinates), np.uint8).reshape(len(coordinates), HASHES)
    return np.stack([(rows == row).sum(axis=1) >= LIKELY * HASHES for row in rows])


def _similar(sets: list[bytes], percent: int) -> np.ndarray:
    """Which shingle sets have 100 * intersection >= percent * union."""
    arrays = [np.frombuffer(each, np.uint64) for each in sets]
    sizes = np.array([len(each) for each in arrays])
    member = np.repeat(np.arange(len(arrays)), sizes)
    _, shingle, counts = np.unique(np.concatenate(arrays), return_inverse=True, return_counts=True)
    shared = counts[shingle] > 1
    number = np.cumsum(counts > 1) - 1
    member, shingle = member[shared], number[shingle[shared]]
    order = np.argsort(shingle, kind="stable")
    member, shingle = member[order], shingle[order]
    common = np.zeros((len(arrays), len(arrays)), np.float32)
    step = max(256, (1 << 22) // len(arrays))
    for first in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, step):
        here = slice(*np.searchsorted(shingle, [first, first + step]))
        present = np.zeros((len(arrays), step), np.float32)
        present[member[here], shingle[here] - first] = 1
        common += present @ present.T
    common = common.astype(np.int64)
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """The ids and values of each group, from batches that are sorted by group."""
    kept = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = (pa.concat_tables([kept, table]) if kept is not None else table).combine_chunks()
        if not len(table):
            continue
        cuts = np.zeros(len(table), bool)
        for name in ("part", "i", "j"):
            values = table[name].to_numpy()
            cuts[1:] |= values[1:] != values[:-1]
        edges = [0, *np.flatnonzero(cuts).tolist()]
        ids, values = table["id"].to_numpy(), table["value"].combine_chunks()
        values = values.chunk(0) if isinstance(values, pa.ChunkedArray) else values
        for first, last in zip(edges[:-1], edges[1:], strict=True):
            yield ids[first:last], values.slice(first, last - first)
        kept = table.slice(edges[-1])
    if kept is not None and len(kept):
        yield kept["id"].to_numpy(), kept["value"].combine_chunks()


def _links_in_blocks(members: DataFrame, compare: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """Links (a, b) that connect what `compare` finds alike among the members of each part.

    `members` has part, blocks, id and value. A part is dealt into blocks, and each pair of blocks is
    compared by one task, which reports a link from each member to the first of its connected part.
    """
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.struct(F.least("block", j).alias("i"), F.greatest("block", j).alias("j")))
    dealt = members.withColumn("block", F.pmod(F.xxhash64("id", F.lit(3)), F.col("blocks"))).select("part", "id", "value", F.inline(others))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = [], []
        for ids, values in _runs(batches):
            if len(ids) > 1:
                labels = _labels(compare(values.to_pylist()))
                moved = np.flatnonzero(labels != np.arange(len(labels)))
                left.append(ids[moved])
                right.append(ids[labels[moved]])
            if len(left) >= 10_000:
                yield pa.record_batch([np.concatenate(left), np.concatenate(right)], names=["a", "b"])
                left, right = [], []
        if left:
            yield pa.record_batch([np.concatenate(left), np.concatenate(right)], names=["a", "b"])

    return dealt.repartition("part", "i", "j").sortWithinPartitions("part", "i", "j").mapInArrow(find, "a long, b long")


def _small(table: DataFrame) -> DataFrame:
    """A stored table, marked for broadcast if it is known to be small."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of `docs`: doc_id, n_shingles, component_id, kept.

    Documents are linked if their sets of lower-cased word shingles have a Jaccard similarity of at least
    `percent` / 100. component_id is the smallest doc_id that links lead to, and the document of that id
    is kept. Null and blank texts have no shingles and link to nothing. Rows that share a doc_id count as
    one document; rows without one are kept, and their component is null unless their set occurs
    elsewhere. Other columns are ignored.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketched = stable(docs.select("doc_id", sketch(F.col("text"), shingle_words).alias("s")).select("doc_id", "s.*"))
    sets = stable(
        sketched.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("id"), F.first(F.struct("n_shingles", "bands", "bytes")).alias("s"))
        .select("digest", "id", "s.*")
    )

    entries = sets.select("id", F.explode("bands").alias("part"))
    shared = stable(entries.groupBy("part").agg(F.count("*").alias("n")).where("n > 1"))
    blocks = F.ceil(F.col("n") / BLOCK_MEMBERS).cast("int")
    in_bucket = entries.join(_small(shared), "part").select("part", "id", blocks.alias("blocks"))
    likely = _links_in_blocks(in_bucket.join(sets.select("id", F.col("bytes").alias("value")), "id"), _likely)

    families = connected_components(likely)
    families = families.union(families.select("component", "component").distinct())
    sized = families.join(sets.select(F.col("id").alias("node"), "n_shingles"), "node")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_MEMBERS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    members = stable(sized.join(sized.groupBy("component").agg(blocks.alias("blocks")), "component").select(F.col("node").alias("doc_id"), F.col("component").alias("part"), "blocks").distinct())

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                values = pa.array([each.tobytes() for each in shingle_sets(part["text"], shingle_words)], pa.binary())
                yield pa.record_batch([part["part"], part["blocks"], part["doc_id"], values], names=["part", "blocks", "id", "value"])

    compared = docs.join(_small(members), "doc_id").select("part", "blocks", "doc_id", "text").mapInArrow(full_sets, "part long, blocks int, id long, value binary").where("length(value) > 0")
    links = _links_in_blocks(compared, lambda sets_: _similar(sets_, percent))
    components = connected_components(links)

    classes = sets.select("digest", "id").join(components.withColumnRenamed("node", "id"), "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    return (
        sketched.select("doc_id", "n_shingles", "digest")
        .join(classes, "digest", "left")
        .withColumn("component_id", F.coalesce("component", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with one row of each group of near duplicates: any row of the group's smallest doc_id.

    Rows without a key are kept.
    """
    dropped = near_duplicates(docs, key=key, text=text).where("NOT kept").select(F.col("doc_id").alias("_dropped")).distinct()
    left = docs.join(dropped, F.col(key) == F.col("_dropped"), "left_anti")
    repeated = stable(docs.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_repeated")).count().where("count > 1").drop("count"))
    if repeated.isEmpty():
        return left
    same = F.col(key) == F.col("_repeated")
    return left.join(repeated, same, "left_anti").union(left.join(repeated, same, "left_semi").dropDuplicates([key]))
