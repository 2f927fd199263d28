"""Repairs conversations whose turns are missing, repeated, cut off or wrongly labelled.

A sound conversation is an optional system turn and then pairs of user and assistant turns. The turns are
aligned with every such pattern whose length can still be the cheapest (Wagner-Fischer), within the band that
the best cost so far leaves open (Ukkonen); of equally cheap repairs the one whose list of edits comes first
is taken. Long conversations are aligned in chunks, for every role that a chunk may follow and end with.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.session import stored

DELETE, INSERT, RELABEL, CUT_OFF = 2, 5, 1, 5
CHUNK = 8
PIECE = 4096
NAMES = {"u": "user", "a": "assistant"}
SPACES = " \t\n\v\f\r"
STEPS = "conv_id {}, step int, edit string, new_role string, at long, illegal boolean"


def _align(turns: str, target: str, limit: float, last: bool) -> tuple[int, str] | None:
    """The cheapest edits that turn `turns` into `target`, if they cost no more than `limit`.

    A turn is two characters: its role's initial, and its fault (b blank, d duplicate, t truncated, or -).
    Edits are K keep, R relabel, D delete, I insert. Only the conversation's last chunk may end in an insert.
    """
    n, width = len(turns) // 2, len(target)
    least = lambda surplus: DELETE * surplus if surplus > 0 else -INSERT * surplus

    def moves(i: int, j: int) -> Iterator[tuple[str, float, int, int]]:
        """Edits at a cell, in the order in which equally cheap ones are preferred."""
        if i < n:
            yield "D", DELETE, i + 1, j
        if j < width and target[j] != "s" and (i < n or last):
            yield "I", INSERT, i, j + 1
        if i < n and j < width and turns[2 * i + 1] not in "bd":
            cut_off = CUT_OFF * (turns[2 * i + 1] == "t")
            if turns[2 * i] == target[j]:
                yield "K", cut_off, i + 1, j + 1
            elif target[j] != "s":
                yield "R", RELABEL + cut_off, i + 1, j + 1

    cost = {(n, width): 0}
    for i in range(n, -1, -1):
        for j in range(width, -1, -1):
            if (i, j) != (n, width) and least(i - j) + least(n - i - width + j) <= limit:
                cost[i, j] = min((price + cost.get((a, b), math.inf) for _, price, a, b in moves(i, j)), default=math.inf)
    if (0, 0) not in cost or cost[0, 0] == math.inf or cost[0, 0] > limit:
        return None
    i = j = 0
    edits = []
    while (i, j) != (n, width):
        edit, i, j = next((edit, a, b) for edit, price, a, b in moves(i, j) if price + cost.get((a, b), math.inf) == cost[i, j])
        edits.append(edit)
    return cost[0, 0], "".join(edits)


def _pattern(before: str, length: int) -> str:
    """Alternating roles that may follow the role `before`."""
    return ("au" if before == "u" else "ua") * (length // 2) + ("a" if before == "u" else "u") * (length % 2)


@lru_cache(100_000)
def _repairs(turns: str, before: str, last: bool) -> dict[str, tuple[int, str]]:
    """By the role that a chunk ends with, the cost and edits of its cheapest repair after the role `before`."""
    usable = sum(fault not in "bd" for fault in turns[1::2])
    floor = DELETE * (len(turns) // 2 - usable)
    found: dict[str, tuple[int, str]] = {}
    # Two inserted turns more than there are usable ones reach either role; a longer pattern only adds pairs.
    for length in sorted(range(usable + 3), key=lambda length: abs(length - usable)):
        bound = floor + (DELETE * (usable - length) if length < usable else INSERT * (length - usable))
        targets = [_pattern(before, length)] + ["s" + _pattern("s", length - 1)] * (before == "" and length > 0)
        for target in targets:
            end = target[-1:] or before
            limit = found.get(end, (math.inf,))[0]
            if bound <= limit and (repair := _align(turns, target, limit, last)):
                found[end] = min(repair, found.get(end, repair))
    return found


def cheapest_repair(turns: str) -> str:
    """The edits of a whole conversation."""
    chunks = [turns[i : i + 2 * CHUNK] for i in range(0, len(turns), 2 * CHUNK)]
    rest = {"": 0, "a": 0}  # what the chunks still to come cost, by the role before them
    choices = []
    for chunk in reversed(chunks):
        options = {}
        for before in ("", "s", "u", "a"):
            ends = _repairs(chunk, before, not choices)
            options[before] = min(((cost + rest[end], edits, end) for end, (cost, edits) in ends.items() if end in rest), default=None)
        choices.append({before: choice for before, choice in options.items() if choice})
        rest = {before: choice[0] for before, choice in choices[-1].items()}
    edits, before = [], ""
    for choice in reversed(choices):
        _, part, before = choice[before]
        edits.append(part)
    return "".join(edits)


def _steps(conv_id, turns: str, places: list[int]) -> Iterator[tuple]:
    """A row for every edit of a conversation."""
    row, before = 0, ""
    for step, edit in enumerate(cheapest_repair(turns)):
        given = None
        if edit != "D":
            before = turns[2 * row] if edit == "K" else "a" if before == "u" else "u"
            given = None if edit == "K" else NAMES[before]
        if edit == "I":
            yield conv_id, step, edit, given, None, False
        else:
            illegal = row > 0 and turns[2 * row - 2] + turns[2 * row] not in ("su", "ua", "au")
            yield conv_id, step, edit, given, places[row], illegal
            row += 1


def _repair(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Edits of conversations that come as pieces, in order."""
    rows: list[tuple] = []

    def table() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    current, turns, places = None, "", []
    for batch in batches:
        for conv_id, _, first, piece in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if conv_id != current:
                rows += _steps(current, turns, places)
                current, turns, places = conv_id, "", []
            turns += piece
            places += range(first, first + len(piece) // 2)
            if len(rows) > 50_000:
                yield table()
                rows = []
    rows += _steps(current, turns, places)
    if rows:
        yield table()


def repair_turns(turns: DataFrame) -> DataFrame:
    """One row per edit: conv_id, step, edit, role, text, turn, fault, illegal.

    `turns` has conv_id, turn, role and text; other columns are ignored. Turns are taken in the order of turn,
    null first, then role and text; a null role or text is a single space. A turn's fault is the first that holds:
    `blank`, `duplicate` (role and text came earlier) or `truncated` (the last character that isn't a space is
    none of `.!?`). `illegal` marks a turn that can't follow the one before it. Steps with the edits K, R and
    I, in order, are the repaired conversation, with role and text as they are afterwards; an inserted turn's
    text is empty. Rows with edit D were deleted and keep their own role and text.

    All turns are sorted together, so that a long conversation spreads over many tasks; only two characters
    for each of its turns meet in one.
    """
    space = F.lit(" ")
    rows = turns.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    ranged = rows.repartitionByRange("conv_id", F.col("turn").asc_nulls_first(), "role")
    ranged = ranged.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    rows = stored(ranged.withColumn("at", F.monotonically_increasing_id()), "turns")

    firsts = rows.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    end = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    marked = rows.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "at", end.alias("end")).join(firsts, "at", "left")
    fault = F.when(F.col("end") == "", "b").when(F.col("first").isNull(), "d").when(~F.col("end").isin(".", "!", "?"), "t").otherwise("-")
    initial = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("-")
    coded = stored(marked.select("conv_id", "at", F.concat(initial, fault).alias("code")), "turn-codes")
    pieces = coded.groupBy("conv_id", F.floor(F.col("at") / PIECE).alias("piece")).agg(F.min("at").alias("first"), F.array_sort(F.collect_list(F.struct("at", "code"))).alias("codes"))
    pieces = pieces.select("conv_id", "piece", "first", F.array_join("codes.code", "").alias("codes"))

    steps_schema = STEPS.format(turns.schema["conv_id"].dataType.simpleString())
    empty = turns.sparkSession.createDataFrame([], steps_schema)
    schema = pa.schema(empty.toArrow().schema)
    steps = pieces.repartition("conv_id").sortWithinPartitions("conv_id", "piece").mapInArrow(lambda batches: _repair(batches, schema), steps_schema)
    faults = F.create_map(*[F.lit(x) for x in ("b", "blank", "d", "duplicate", "t", "truncated")])
    found = rows.select("at", "turn", "role", "text").join(coded.select("at", F.substring("code", 2, 1).alias("fault")), "at")
    return steps.join(found, "at", "left").select(
        "conv_id",
        "step",
        "edit",
        F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        "turn",
        F.try_element_at(faults, "fault").alias("fault"),
        "illegal",
    )


def repair_reports(steps: DataFrame) -> DataFrame:
    """Per conversation what was wrong, the edits and their cost, and a digest of the repaired turns.

    `gaps` counts the numbers that lack between a conversation's first and last turn. The digest is the SHA-256
    of all `role:text`, joined by line breaks.
    """
    count = lambda condition: F.coalesce(F.sum(condition.cast("long")), F.lit(0))
    price = F.when(F.col("edit") == "D", DELETE).when(F.col("edit") == "I", INSERT).otherwise(F.when(F.col("edit") == "R", RELABEL).otherwise(0) + F.when(F.col("fault") == "truncated", CUT_OFF).otherwise(0))
    message = F.when(F.col("edit") != "D", F.concat("role", F.lit(":"), "text"))
    ordered = F.array_sort(F.collect_list(F.struct("step", "edit", message.alias("message"))))
    reports = steps.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps"),
        *[count(F.coalesce(F.col("fault") == name, F.lit(False))).alias(name) for name in ("blank", "duplicate", "truncated")],
        count(F.col("illegal")).alias("illegal"),
        F.sum(price).cast("long").alias("cost"),
        ordered.alias("steps"),
    )
    return reports.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
        F.array_join("steps.edit", "").alias("audit"),
        F.sha2(F.array_join("steps.message", "\n"), 256).alias("repaired_sha256"),
    )
