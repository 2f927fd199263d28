"""Passages that repeat across documents, found by compact windows.

A text is read as the sequence of its five-word shingles. The Cartesian tree of the shingles' hashes
splits the text at its smallest hash, then each side at its own, and so on: every node is a compact
window, the largest stretch in which all subsequences that hold the node's shingle share it as their
minimum. Only windows as wide as the shortest passage are kept. Two texts that share a passage share its
smallest shingle as the centre of such a window: surely if the passage is the same, and under one of several
hash functions or another if a few words differ. Texts whose windows agree in the centre and its surroundings
are compared word by word, each with the first text of its group. Where that finds nothing, whole runs of
words around the centre are matched by their hash, so no exact repeat is missed, and what is left is compared
with the rest of its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.word_arrays import mix, shingles, texts
from faultline.session import stored

SHINGLE = 5
FUNCTIONS = 4
BROADCAST_ROWS = 1_000_000
# Pairs of passages that are worked on together.
CUTS = 1000


def compact_windows(ranks: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First, centre and last position of all compact windows of at least `width` positions.

    `ranks` are the shingles' hashes, `offsets` the texts' ranges in them. The trees of all texts are
    built together, one level at a time. Of equal hashes in a window, the first is its centre.
    """
    place_bits = np.uint64(max(1, int(len(ranks)).bit_length()))
    places = np.arange(len(ranks), dtype=np.uint64)
    packed = np.append((ranks >> place_bits << place_bits) | places, np.uint64(0))
    first, last = offsets[:-1], offsets[1:] - 1
    found = []
    while True:
        wide = last - first + 1 >= width
        first, last = first[wide], last[wide]
        if not len(first):
            break
        cuts = np.stack([first, last + 1], axis=1).ravel()
        least = np.minimum.reduceat(packed, cuts)[::2]
        centre = (least & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
        found.append((first, centre, last))
        first, last = np.stack([first, centre + 1], axis=1).ravel(), np.stack([centre - 1, last], axis=1).ravel()
    return tuple(np.concatenate(each) for each in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3


def sure_run(width: int, percent: int) -> int:
    """Shingles in a row that two passages of `width` and more share, if they share `percent` of a hundred.

    A changed, added or missing word breaks at least SHINGLE - 1 shingles in a row. Passages of twice the
    width hold a shorter one that meets the rule as well.
    """
    runs = []
    for length in range(width, 2 * width + 1):
        broken = length * (100 - percent) // 100
        runs.append(-(-(length - broken) // (broken // (SHINGLE - 1) + 1)))
    return max(1, min(runs))


def _windows(batches: Iterator[pa.RecordBatch], width: int, side: int) -> Iterator[pa.RecordBatch]:
    """Rows (hash, doc_id, centre, left, right, before, after) for the compact windows of each text.

    `hash` is that of the centre and the hash function. `left` and `right` have the centre together with the
    `side` shingles on one side of it, in 32 bits, or null past the text's ends. `before` and `after` say how far
    runs of `width` shingles around the centre reach in the window.
    """
    for batch in batches:
        ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        for part in texts(batch["text"]):
            words, offsets = part.word_hashes(fold_case=True)
            runs = shingles(words, SHINGLE)
            # A text's last positions would reach into the next one, and aren't shingles of its own.
            counts = np.maximum(np.diff(offsets) - SHINGLE + 1, 0)
            own = np.concatenate([[0], np.cumsum(counts)])
            text = np.repeat(np.arange(len(part)), counts)
            runs = runs[np.arange(own[-1]) - own[text] + offsets[text]]
            around = np.append(shingles(runs, side + 1), np.zeros(side, np.uint64))[: len(runs)]
            for function in range(FUNCTIONS):
                seeded = mix(runs + np.uint64(function))
                first, centre, last = compact_windows(seeded, own, width)
                begin, end = own[text[centre]], own[text[centre] + 1]
                sides = [(centre - side, centre - side < begin), (centre, centre + side >= end)]
                yield pa.record_batch(
                    [
                        seeded[centre].view(np.int64),
                        ids[part.first_row + text[centre]],
                        (centre - begin).astype(np.int32),
                        *[pa.array(around[np.where(past, centre, place)].astype(np.uint32).view(np.int32), mask=past) for place, past in sides],
                        np.minimum(centre - first, width - 1).astype(np.int32),
                        np.minimum(last - centre, width - 1).astype(np.int32),
                        np.full(len(centre), function, np.int8),
                    ],
                    names=["hash", "doc_id", "centre", "left", "right", "before", "after", "function"],
                )


def _stretches(same: np.ndarray, width: int, percent: int) -> list[tuple[int, int]]:
    """Disjoint stretches of at least `width` positions in which `percent` of a hundred are the same.

    All such stretches are found, and overlapping ones joined. They begin and end with positions that are
    the same, unless that makes them too short.
    """
    if len(same) < width:
        return []
    score = np.concatenate([[0], np.cumsum(np.where(same, 100 - percent, -percent))])
    # The best score at each place or later falls from left to right, so the last end that is no worse
    # than a start can be searched.
    later = np.maximum.accumulate(score[::-1])
    ends = len(same) - np.searchsorted(later, score)
    starts = np.flatnonzero(ends - np.arange(len(score)) >= width)
    matches, found = np.flatnonzero(same), []
    for start, end in zip(starts.tolist(), ends[starts].tolist(), strict=True):
        if found and end <= found[-1][2]:
            continue
        inner = matches[np.searchsorted(matches, start) : np.searchsorted(matches, end)]
        first, last = int(inner[0]), int(inner[-1]) + 1
        first = max(start, min(first, last - width))
        last = max(last, first + width)
        if found and first <= found[-1][1]:
            found[-1] = (found[-1][0], max(last, found[-1][1]), end)
        else:
            found.append((first, last, end))
    return [(first, last) for first, last, _ in found]


def _cut_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each of a text's spans its pair, and the hashes (32 bits a word) of words first to last - 1.

    `skipped` counts the places from first on that lie before the text.
    """
    for batch in batches:
        bounds = batch["spans"].offsets.to_numpy()
        pair, first, last = batch["spans"].flatten().flatten()
        first, last = first.to_numpy(), last.to_numpy()
        begin = np.maximum(first, 0)
        for part in texts(batch["text"]):
            words, offsets = part.word_hashes(fold_case=True)
            words = words.astype(np.uint32)
            for i in range(len(part)):
                spans = range(*(bounds[part.first_row + i : part.first_row + i + 2] - bounds[0]))
                for some in (spans[at : at + CUTS] for at in range(0, len(spans), CUTS)):
                    cut = [words[offsets[i] + begin[row] : min(offsets[i] + last[row], offsets[i + 1])].tobytes() for row in some]
                    own = slice(some.start, some.stop)
                    yield pa.record_batch([pair[own], pa.array((begin - first)[own], pa.int32()), pa.array(cut, pa.binary())], names=["pair", "skipped", "words"])


def _cut(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """The words of spans (doc_id, pair, first, last): pair, skipped, words.

    A text travels once for each CUTS of its spans, not once for each.
    """
    counts = spans.groupBy("doc_id").agg(F.ceil(F.count("*") / CUTS).alias("parts"))
    part = F.pmod(F.xxhash64("pair"), F.col("parts"))
    lists = spans.join(counts, "doc_id").groupBy("doc_id", part.alias("part")).agg(F.collect_list(F.struct("pair", F.col("first").cast("int").alias("first"), F.col("last").cast("int").alias("last"))).alias("spans"))
    lists = stored(lists, "passage-spans")
    lists = F.broadcast(lists) if lists.agg(F.coalesce(F.sum(F.size("spans")), F.lit(0))).first()[0] <= BROADCAST_ROWS else lists
    return docs.join(lists, "doc_id").select("spans", "text").mapInArrow(_cut_words, "pair long, skipped int, words binary")


class Side:
    """The shingles of one side of many pairs, from the hashes of its words."""

    def __init__(self, words: pa.Array, size: int = SHINGLE):
        offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1] // 4
        values = np.frombuffer(words.buffers()[2], np.uint32) if words.buffers()[2] else np.zeros(0, np.uint32)
        self.shingles = shingles(values[offsets[0] : offsets[-1]].astype(np.uint64), size)
        self.starts = (offsets[:-1] - offsets[0]).astype(np.int64)
        self.counts = np.maximum(np.diff(offsets) - size + 1, 0).astype(np.int64)
        self.bounds = np.append(0, np.cumsum(self.counts))
        self.pair = np.repeat(np.arange(len(words)), self.counts)
        self.place = np.arange(self.bounds[-1]) - self.bounds[self.pair]
        self.own = self.shingles[self.starts[self.pair] + self.place] if len(self.pair) else np.zeros(0, np.uint64)

    def marks(self) -> np.ndarray:
        """A number of 22 bits for each shingle together with its pair."""
        return (mix(self.own + self.pair.astype(np.uint64)) >> np.uint64(42)).astype(np.int64)

    def same(self, other: Side, shift: np.ndarray, drift: int) -> np.ndarray:
        """Which shingles stand in the pair's other side as well, `shift` places on, give or take `drift`."""
        out = np.zeros(len(self.own), bool)
        if not len(self.own) or not len(other.own):
            return out
        # Most shingles that aren't on the other side at all drop out here.
        held = np.zeros(1 << 22, bool)
        held[other.marks()] = True
        rest = np.flatnonzero(held[self.marks()])
        for step in sorted(range(-drift, drift + 1), key=abs):
            pair = self.pair[rest]
            place = self.place[rest] + shift[pair] + step
            inside = (place >= 0) & (place < other.counts[pair])
            equal = inside & (other.own[np.where(inside, other.bounds[pair] + place, 0)] == self.own[rest])
            out[rest[equal]] = True
            rest = rest[~equal]
        return out

    def stretches(self, same: np.ndarray, width: int, percent: int) -> dict[int, list[tuple[int, int]]]:
        """By pair, the stretches of `_stretches`."""
        found = np.flatnonzero(same)
        pairs, begin, count = np.unique(self.pair[found], return_index=True, return_counts=True)
        enough = 100 * count >= percent * width
        pairs, begin, count = pairs[enough], begin[enough], count[enough]
        first, last = self.place[found[begin]], self.place[found[begin + count - 1]] + 1
        # Where the outermost equal shingles enclose enough others, nothing can be longer.
        whole = (last - first >= width) & (100 * count >= percent * (last - first))
        out = {pair: [(a, b)] for pair, a, b in zip(pairs[whole].tolist(), first[whole].tolist(), last[whole].tolist(), strict=True)}
        for pair in pairs[~whole].tolist():
            if spans := _stretches(same[self.bounds[pair] : self.bounds[pair + 1]], width, percent):
                out[pair] = spans
        return out


def _verify(batches: Iterator[pa.RecordBatch], width: int, percent: int, drift: int) -> Iterator[pa.RecordBatch]:
    """The stretches of either side of a pair that the other side has too, counted from the start of its cut."""
    for batch in batches:
        for start in range(0, len(batch), CUTS):
            rows, found = batch.slice(start, CUTS), []
            skipped = [rows[name].to_numpy().astype(np.int64) for name in ("left_skipped", "right_skipped")]
            left, right = Side(rows["left"]), Side(rows["right"])
            shift = skipped[0] - skipped[1]
            ours = left.stretches(left.same(right, shift, drift), width, percent)
            theirs = right.stretches(right.same(left, -shift, drift), width, percent)
            for pair in ours.keys() & theirs.keys():
                a, b = ([(first + own[pair], last + own[pair]) for first, last in spans[pair]] for own, spans in zip(skipped, (ours, theirs), strict=True))
                for side, spans, others in ((0, a, b), (1, b, a)):
                    found += [(pair, side, first, last + SHINGLE - 1) for first, last in spans if any(first < end + drift and begin < last + drift for begin, end in others)]
            pairs, *columns = zip(*found, strict=True) if found else [()] * 4
            kinds = (pa.int8(), pa.int32(), pa.int32())
            yield pa.record_batch([rows["pair"].take(pa.array(pairs, pa.int64())), *[pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]], names=["pair", "side", "from", "to"])


def _compared(docs: DataFrame, met: DataFrame, width: int, percent: int) -> DataFrame:
    """Passages (doc_id, first, last, earliest) around the places where two documents met."""
    # Added and missing words move what follows; a passage of up to twice the width bears so many.
    reach, drift = 2 * width, 2 * width * (100 - percent) // 100
    spans = met.select("doc_id", "other", (F.col("centre") - F.col("other_centre")).alias("shift"), (F.col("centre") - reach).alias("first"), (F.col("centre") + reach + SHINGLE).alias("last"))
    pairs = _merged(spans, ["doc_id", "other", "shift"], F.count("*").alias("places")).drop("places")
    pairs = stored(pairs.withColumn("pair", F.xxhash64("doc_id", "other", "shift", "first")), "passage-pairs")
    def side(doc_id: str, shift: Column, name: str) -> DataFrame:
        """One side of all pairs, cut out where it stands."""
        spans = pairs.select(F.col(doc_id).alias("doc_id"), "pair", (F.col("first") - shift).alias("first"), (F.col("last") - shift).alias("last"))
        return _cut(docs, spans).select("pair", F.col("skipped").alias(f"{name}_skipped"), F.col("words").alias(name))

    both = side("doc_id", F.lit(0), "left").join(side("other", F.col("shift"), "right"), "pair")
    verified = both.mapInArrow(lambda batches: _verify(batches, width, percent, drift), "pair long, side byte, from int, to int").join(pairs, "pair")
    begin = F.col("first") - F.when(F.col("side") == 1, F.col("shift")).otherwise(0)
    passages = verified.select(
        F.when(F.col("side") == 1, F.col("other")).otherwise(F.col("doc_id")).alias("doc_id"),
        (begin + F.col("from")).alias("first"),
        (begin + F.col("to")).alias("last"),
        F.least("doc_id", "other").alias("earliest"),
    )
    return stored(_merged(passages, ["doc_id"], F.min("earliest").alias("earliest")), "passages")


def _meetings(windows: DataFrame) -> DataFrame:
    """Each window of a place with the window `other`, `other_centre` it meets there first.

    That is the first one of the place, so that a passage in many documents makes as many pairs as it has
    copies. All windows of the first document meet the first one of another.
    """
    seconds = windows.where("doc_id <> lead.doc_id").groupBy("place").agg(F.min(F.struct("doc_id", "centre")).alias("second"))
    partner = F.when(F.col("doc_id") == F.col("lead.doc_id"), F.col("second")).otherwise(F.col("lead"))
    met = windows.join(seconds, "place").withColumn("partner", partner)
    return met.select("doc_id", "centre", F.col("partner.doc_id").alias("other"), F.col("partner.centre").alias("other_centre"))


def _outside(windows: DataFrame, passages: DataFrame) -> DataFrame:
    """The windows whose centre is in none of the passages."""
    spans = passages.select(F.col("doc_id").alias("in_doc"), "first", "last")
    inside = (F.col("doc_id") == F.col("in_doc")) & (F.col("first") <= F.col("centre")) & (F.col("last") >= F.col("centre") + SHINGLE)
    return windows.join(spans, inside, "left_anti")


def _later_meetings(docs: DataFrame, windows: DataFrame, found: DataFrame, width: int, percent: int) -> DataFrame | None:
    """Passages of the windows that have met strangers only, from meetings with all other documents of their places.

    A place's documents come in turn by doc_id, each time four times as many as before. A window leaves once its
    centre is in a passage, so many copies that follow a few strangers don't all meet each other.
    """
    alone = stored(_outside(windows.select("place", "doc_id", "centre"), found), "lone-windows")
    turn = F.dense_rank().over(Window.partitionBy("place").orderBy("doc_id"))
    others = windows.join(alone.select("place").distinct(), "place", "left_semi")
    others = stored(others.select("place", F.col("doc_id").alias("other"), F.col("centre").alias("other_centre"), turn.alias("turn")), "places")
    last = others.agg(F.max("turn")).first()[0] or 0
    passages, begin, size = None, 2, 4
    while begin <= last:
        met = alone.join(others.where(F.col("turn").between(begin, begin + size - 1)), "place").where("doc_id <> other")
        # Either document may have asked for the meeting; the later one is named first.
        asked = F.col("doc_id") > F.col("other")
        pick = lambda yes, no: F.when(asked, F.col(yes)).otherwise(F.col(no))
        met = met.select(pick("doc_id", "other").alias("doc_id"), pick("centre", "other_centre").alias("centre"), pick("other", "doc_id").alias("other"), pick("other_centre", "centre").alias("other_centre"))
        more = _compared(docs, met, width, percent)
        passages = more if passages is None else passages.unionAll(more)
        begin, size = begin + size, 4 * size
        if begin <= last:
            alone = stored(_outside(alone, more), "lone-windows")
    return passages


def _exact_runs(docs: DataFrame, windows: DataFrame, width: int) -> DataFrame:
    """Passages (doc_id, first, last, earliest): runs of `width` shingles around the windows' centres that other documents have too.

    Two documents with a run in common have a window each with its smallest shingle as the centre, so none is
    missed. The run's hash is enough to find it; documents needn't be compared.
    """
    windows = stored(windows.withColumn("pair", F.monotonically_increasing_id()), "open-windows")
    spans = windows.select("doc_id", "pair", (F.col("centre") - F.col("before")).alias("first"), (F.col("centre") + F.col("after") + SHINGLE).alias("last"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Side(batch["words"], width + SHINGLE - 1)
            yield pa.record_batch([batch["pair"].take(pa.array(found.pair)), pa.array(found.place, pa.int32()), pa.array(found.own.view(np.int64))], names=["pair", "at", "run"])

    found = _cut(docs, spans).mapInArrow(runs, "pair long, at int, run long").join(windows.select("pair", "doc_id", (F.col("centre") - F.col("before")).alias("begin")), "pair")
    found = stored(found.select("run", "doc_id", (F.col("begin") + F.col("at")).alias("first")), "runs")
    several = found.groupBy("run").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("most")).where("earliest < most").drop("most")
    return found.join(several, "run").select("doc_id", "first", (F.col("first") + width + SHINGLE - 1).alias("last"), "earliest")


def repeated_passages(docs: DataFrame, min_words: int = 50, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per passage that a document shares with another: doc_id, first_word, last_word, n_words, earliest_doc, kept.

    A passage has at least `min_words` words, and `percent` of a hundred of its five-word shingles stand
    in the other document's passage too, in any case, at the same places but for added and missing words.
    Words count from 0; last_word is within the passage. Overlapping finds are one passage. earliest_doc is
    the smallest doc_id that the passage was compared with, or the document itself; there the passage is
    kept, elsewhere it can be cut. Repeats inside one document don't count. Null and short texts have no
    passages; rows without a key are left out, and rows that share one are compared with other keys only.
    Other columns are ignored.
    """
    width = min_words - SHINGLE + 1
    side = sure_run(width, percent) // 2
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id IS NOT NULL")
    columns = "hash long, doc_id long, centre int, left int, right int, before int, after int, function byte"
    windows = docs.mapInArrow(lambda batches: _windows(batches, width, side), columns)

    # Windows meet if they also agree on one side of their centre: a common phrase alone joins nothing.
    alike = Window.partitionBy("hash")
    shared = stored(windows.withColumn("several", F.min("doc_id").over(alike) < F.max("doc_id").over(alike)).where("several").drop("several"), "shared-windows")
    place = F.explode(F.array(*[F.when(F.col(name).isNotNull(), F.xxhash64("hash", F.lit(name), name)) for name in ("left", "right")])).alias("place")
    places = shared.select("doc_id", "centre", place).where("place IS NOT NULL")
    leads = places.groupBy("place").agg(F.min(F.struct("doc_id", "centre")).alias("lead"), F.max("doc_id").alias("most")).where("lead.doc_id < most").drop("most")
    places = stored(places.join(leads, "place"), "open-windows")
    found = _compared(docs, _meetings(places), width, percent)

    # A window may have met a stranger. Where its runs aren't all in a passage, others with the same run are sought.
    inside = found.select(F.col("doc_id").alias("in_doc"), "first", "last")
    covered = (F.col("doc_id") == F.col("in_doc")) & (F.col("first") <= F.col("centre") - F.col("before")) & (F.col("last") >= F.col("centre") + F.col("after") + SHINGLE)
    left = shared.where("function = 0").join(inside, covered, "left_anti")
    found = stored(found.unionAll(_exact_runs(docs, left, width)), "passages")
    # What still stands alone may share a passage with changed words with a document it hasn't met.
    later = _later_meetings(docs, places, found, width, percent)
    passages = _merged(found if later is None else found.unionAll(later), ["doc_id"], F.min("earliest").alias("earliest"))
    return passages.select(
        "doc_id",
        F.col("first").alias("first_word"),
        (F.col("last") - 1).alias("last_word"),
        (F.col("last") - F.col("first")).alias("n_words"),
        F.col("earliest").alias("earliest_doc"),
        (F.col("earliest") == F.col("doc_id")).alias("kept"),
    )


def _merged(spans: DataFrame, keys: list[str], value: Column) -> DataFrame:
    """Spans [first, last) of each key with overlapping ones made one, and an aggregate of their rows."""
    in_order = Window.partitionBy(*keys).orderBy("first", "last")
    before = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("first") <= before, 0).otherwise(1)
    grouped = spans.withColumn("begins", begins).withColumn("number", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return grouped.groupBy(*keys, "number").agg(F.min("first").alias("first"), F.max("last").alias("last"), value).drop("number")
