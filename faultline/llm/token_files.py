"""Token ids of documents in grammar-compressed shards.

A shard is a row of a Parquet table. Its ids are compressed by Re-Pair: frequent pairs of neighbouring
ids are replaced by new symbols, round after round. The shard stores the rules, the expanded length of
each symbol, and where each document's symbols begin, so that one document can be decoded by itself.
Pairs never cross from one document to the next.
"""

from __future__ import annotations

import functools
import itertools
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faultline.llm.word_arrays import IS_SPACE, Texts, texts

END_ID = 0
SHARD_IDS = 1 << 20
ROUNDS, LEAST_COUNT = 4, 8
TABLE_LOG2 = 20
CACHED_PIECES, ENCODED_AT_ONCE = 1 << 20, 10_000

# Letters, digits, other ASCII characters and parts of longer characters.
KINDS = np.repeat(np.array([0, 3], np.uint8), 128)
KINDS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = 1
KINDS[ord("0") : ord("9") + 1] = 2

# White space that isn't ASCII: the tokenizer joins it with its neighbours, so such texts are encoded whole.
OTHER_SPACE = re.compile(r"[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")

SHARDS = "first_doc long, doc_ids array<long>, symbol_offsets array<long>, token_offsets array<long>, rule_bases array<long>, rules binary, lengths binary, symbols binary"


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """values[start:start + length] for each start, one after the other."""
    ends = np.cumsum(lengths)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)]


class Encoder:
    """Token ids of texts. Each distinct piece is encoded once and remembered.

    A text may be cut before the last blank in front of a word, and where a run of letters or of digits
    ends at another ASCII character: the tokenizer never joins what stands on either side. Texts with
    control tokens are encoded whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()
        self.closes_run = np.arange(256) < 128
        self.controls = [control.content for control in self.tokenizer.get_added_tokens_decoder().values()]
        for control in self.controls:
            self.closes_run[list(control.encode()[1:])] = False

    def _forget(self) -> None:
        # Hashes of the known pieces in order, and for each its place in the arrays below.
        self.known, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.starts, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.irregular = np.zeros(0, bool)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        ids, lengths = [self.ids], [self.lengths]
        for first in range(0, len(pieces), ENCODED_AT_ONCE):
            encoded = [each.ids for each in self.tokenizer.encode_batch_fast(pieces[first : first + ENCODED_AT_ONCE], add_special_tokens=False)]
            ids.append(np.fromiter(itertools.chain.from_iterable(encoded), np.uint32))
            lengths.append(np.fromiter(map(len, encoded), np.int64, len(encoded)))
        self.ids, self.lengths = np.concatenate(ids), np.concatenate(lengths)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.irregular = np.append(self.irregular, [OTHER_SPACE.search(piece) is not None or any(control in piece for control in self.controls) for piece in pieces])
        known = np.append(self.known, keys)
        order = np.argsort(known, kind="stable")
        self.known, self.places = known[order], np.append(self.places, np.arange(len(self.known), len(known)))[order]

    def encode(self, part: Texts) -> list[np.ndarray]:
        """The ids of each text, each followed by END_ID."""
        data = part.bytes
        blank = IS_SPACE[data]
        begins = np.zeros(len(data) + 1, bool)
        begins[: max(0, len(data) - 1)] = blank[:-1] & ~blank[1:]
        kind = KINDS[data]
        begins[1 : len(data)] |= ((kind[:-1] == 1) | (kind[:-1] == 2)) & (kind[1:] != kind[:-1]) & self.closes_run[data[1:]]
        # What follows a text's last character belongs to the next text.
        begins[part.offsets[1:] - 1] = False
        begins[part.offsets] = True
        begins[-1] = False
        begins = np.flatnonzero(begins)
        keys, first, piece = np.unique(part.span_hashes(begins, np.append(begins[1:], len(data))), return_index=True, return_inverse=True)
        new = np.flatnonzero(np.searchsorted(self.known, keys) == np.searchsorted(self.known, keys, "right"))
        if len(self.known) + len(new) > CACHED_PIECES:
            self._forget()
            new = np.arange(len(keys))
        ends = np.append(begins[1:], len(data))
        raw = data.tobytes()
        if len(new):
            spans = zip(begins[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
            self._learn(keys[new], [raw[begin:end].decode() for begin, end in spans])
        place = self.places[np.searchsorted(self.known, keys)][piece]
        lengths = self.lengths[place]
        ids = _gather(self.ids, self.starts[place], lengths)
        piece_offsets = np.searchsorted(begins, part.offsets)
        id_offsets = np.concatenate([[0], np.cumsum(lengths)])[piece_offsets]
        odd = np.concatenate([[0], np.cumsum(self.irregular[place])])[piece_offsets]
        out = []
        for i in range(len(part)):
            own = ids[id_offsets[i] : id_offsets[i + 1]]
            if odd[i + 1] > odd[i]:
                own = np.array(self.tokenizer.encode(raw[part.offsets[i] : part.offsets[i + 1]].decode(), add_special_tokens=False).ids, np.uint32)
            out.append(np.append(own, np.uint32(END_ID)))
        return out


@functools.lru_cache(maxsize=1)
def shared_encoder(path: str) -> Encoder:
    """The encoder that all tasks of a Python worker use, with the pieces that earlier tasks met."""
    return Encoder(path)


def compress(ids: np.ndarray, offsets: np.ndarray, first_symbol: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Re-Pair of some documents' ids: symbols, their offsets, rules (left, right), lengths and rule_bases.

    Rule k makes symbol first_symbol + k. Each round counts all pairs, replaces those that are frequent,
    and starts the rules at its own base, so that rules refer to earlier rounds only.
    """
    symbols, bases, rules, next_symbol = ids.astype(np.uint32), [], [np.zeros((0, 2), np.uint32)], first_symbol
    ends = np.zeros(len(ids) + 1, bool)
    ends[offsets[1:] - 1] = True
    ends = ends[:-1]
    for _ in range(ROUNDS):
        if len(symbols) < 2:
            break
        slot = (symbols[:-1] * np.uint32(0x9E3779B1) ^ symbols[1:] * np.uint32(0x85EBCA77)) >> np.uint32(32 - TABLE_LOG2)
        frequent = np.bincount(slot, minlength=1 << TABLE_LOG2) >= LEAST_COUNT
        places = np.flatnonzero(frequent[slot] & ~ends[:-1])
        slot = slot[places]
        # A slot counts for the pair that it saw last; other pairs that fall on it wait for another round.
        pairs = symbols[places].astype(np.uint64) << np.uint64(32) | symbols[places + 1]
        owner = np.zeros(1 << TABLE_LOG2, np.uint64)
        owner[slot] = pairs
        chosen = owner[slot] == pairs
        places, slot = places[chosen], slot[chosen]
        if not len(places):
            break
        # Of overlapping places, every second one is replaced.
        breaks = np.flatnonzero(np.diff(places, prepend=-2) != 1)
        run_start = np.repeat(breaks, np.diff(np.append(breaks, len(places))))
        first = (np.arange(len(places)) - run_start) % 2 == 0
        places, slot = places[first], slot[first]
        rule = np.zeros(1 << TABLE_LOG2, np.uint32)
        rule[slot] = 1
        used = np.flatnonzero(rule)
        rule[used] = np.arange(next_symbol, next_symbol + len(used))
        rules.append(np.stack([owner[used] >> np.uint64(32), owner[used]], axis=1).astype(np.uint32))
        symbols = symbols.copy()
        symbols[places] = rule[slot]
        ends[places] = ends[places + 1]
        keep = np.ones(len(symbols), bool)
        keep[places + 1] = False
        symbols, ends = symbols[keep], ends[keep]
        bases.append(next_symbol)
        next_symbol += len(used)
    rules = np.concatenate(rules)
    lengths = np.ones(next_symbol, np.uint32)
    for base, after in zip(bases, [*bases, next_symbol][1:], strict=True):
        own = rules[base - first_symbol : after - first_symbol]
        lengths[base:after] = lengths[own[:, 0]] + lengths[own[:, 1]]
    return symbols, np.concatenate([[0], np.flatnonzero(ends) + 1]), rules, lengths[first_symbol:], bases


def expand(symbols: np.ndarray, rules: np.ndarray, bases: list[int]) -> np.ndarray:
    """The ids that some symbols stand for; works on any part of a shard's symbols."""
    for base in reversed(bases):
        made = symbols >= base
        counts = made.astype(np.int64) + 1
        first = (np.cumsum(counts) - counts)[made]
        own = rules[symbols[made].astype(np.int64) - bases[0]]
        symbols = np.repeat(symbols, counts)
        symbols[first], symbols[first + 1] = own[:, 0], own[:, 1]
    return symbols


def write_shards(docs: DataFrame, path: str, tokenizer: str, shard_ids: int = SHARD_IDS, key: str = "doc_id", text: str = "text") -> None:
    """Writes the ids of all texts to a new table at `path`, in ascending order of the key.

    `tokenizer` is a file that every executor can open. Null texts are empty and hold the end id only.
    Null keys come first; repeated rows are written each. A shard ends with the document that brings it to
    `shard_ids` ids. Other columns are ignored.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        first_symbol = encoder.tokenizer.get_vocab_size()
        doc_ids, tokens, size = [], [], 0

        def shard() -> pa.RecordBatch:
            offsets = np.concatenate([[0], np.cumsum([len(each) for each in tokens])])
            symbols, symbol_offsets, rules, lengths, bases = compress(np.concatenate(tokens), offsets, first_symbol)
            values = [next((each for each in doc_ids if each is not None), None), doc_ids, symbol_offsets.tolist(), offsets.tolist(), bases, rules.tobytes(), lengths.tobytes(), symbols.tobytes()]
            kinds = [pa.int64(), *[pa.list_(pa.int64())] * 4, *[pa.binary()] * 3]
            return pa.record_batch([pa.array([value], kind) for value, kind in zip(values, kinds, strict=True)], names=[field.split()[0] for field in SHARDS.split(", ")])

        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            for part in texts(batch["text"], 2 << 20):
                for i, own in enumerate(encoder.encode(part)):
                    doc_ids.append(ids[part.first_row + i])
                    tokens.append(own)
                    size += len(own)
                    if size >= shard_ids:
                        yield shard()
                        doc_ids, tokens, size = [], [], 0
        if doc_ids:
            yield shard()

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, SHARDS).write.option("compression", "zstd").parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a table of shards: doc_id, start, n_tokens and ids_crc32.

    `start` counts the ids of all documents before it, ids_crc32 covers its ids as little-endian 32-bit
    integers.
    """
    kind = "array<struct<doc_id: long, offset: long, n_tokens: long, ids_crc32: long>>"

    @F.arrow_udf(kind)
    def digests(doc_ids: pa.Array, token_offsets: pa.Array, rule_bases: pa.Array, rules: pa.Array, symbols: pa.Array) -> pa.Array:
        out = []
        for row in range(len(doc_ids)):
            bases = rule_bases[row].as_py()
            table = np.frombuffer(rules[row].as_buffer(), np.uint32).reshape(-1, 2)
            ids = expand(np.frombuffer(symbols[row].as_buffer(), np.uint32), table, bases).astype("<u4")
            offsets = token_offsets[row].as_py()
            found = [
                {"doc_id": doc_id, "offset": first, "n_tokens": last - first, "ids_crc32": zlib.crc32(ids[first:last])}
                for doc_id, first, last in zip(doc_ids[row].as_py(), offsets[:-1], offsets[1:], strict=True)
            ]
            out.append(found)
        return pa.array(out, pa.list_(pa.struct([("doc_id", pa.int64()), ("offset", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])))

    shards = spark.read.parquet(path)
    # Shards are ordered by their documents; those that share a first document, by their last one.
    last_doc = F.array_max("doc_ids")
    order = Window.orderBy(F.col("first_doc").asc_nulls_first(), F.col("last_doc").asc_nulls_first(), "shard").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    identity = F.xxhash64("doc_ids", "token_offsets").alias("shard")
    n_ids = F.element_at("token_offsets", -1)
    starts = shards.select("first_doc", last_doc.alias("last_doc"), identity, n_ids.alias("n_ids")).withColumn("before", F.sum("n_ids").over(order) - F.col("n_ids"))
    read = shards.select(identity, F.inline(digests("doc_ids", "token_offsets", "rule_bases", "rules", "symbols")))
    return read.join(starts.select("shard", "before").distinct(), "shard").select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
