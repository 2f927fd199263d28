"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns several points of a ring, and a document belongs to the first point clockwise of its
hash. A shard takes no more than its share of the rows; what lies beyond continues clockwise to the next
shard with room. All shards end equally full, and most documents stay where they are when one is added.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ring(shards: int, virtual_nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the virtual nodes in clockwise order, and the shard of each.

    A shard's points depend on its number alone, so the others keep theirs when shards are added.
    """
    points = np.concatenate([np.random.Generator(np.random.PCG64([11, shard])).integers(-(1 << 63), (1 << 63) - 1, virtual_nodes) for shard in range(shards)])
    order = np.argsort(points, kind="stable")
    return points[order], np.repeat(np.arange(shards), virtual_nodes)[order]


def fill(loads: np.ndarray, owners: np.ndarray, shards: int) -> list[tuple[int, int, int, int, int, int]]:
    """Pieces (arc, first, last, shard, slot, hops) that deal out all rows of all arcs.

    Rows first to last - 1 of an arc go to `shard`, where they take the slots from `slot` on. Owners
    are served first; the rest moves on clockwise, `hops` virtual nodes from home.
    """
    total = int(loads.sum())
    capacity = np.array([total // shards + (shard < total % shards) for shard in range(shards)])
    used, left, done, pieces = np.zeros(shards, np.int64), loads.astype(np.int64), np.zeros(len(loads), np.int64), []
    for hops in range(len(loads)):
        for arc in np.flatnonzero(left):
            shard = owners[(arc + hops) % len(owners)]
            take = int(min(left[arc], capacity[shard] - used[shard]))
            if take:
                pieces.append((int(arc), int(done[arc]), int(done[arc]) + take, int(shard), int(used[shard]), hops))
                used[shard] += take
                done[arc] += take
                left[arc] -= take
        if not left.any():
            break
    return pieces


def assign_shards(rows: DataFrame, shards: int = 24, key: str = "doc_id", virtual_nodes: int = 64) -> DataFrame:
    """`rows` with columns shard (0 to shards - 1), slot (gapless from 0 in each shard) and hops.

    Shards differ by one row at most. Repeated and null keys are dealt out like any others; rows of one
    key share a ring position, so they stand side by side. Columns called shard, slot or hops are
    replaced. Only the row counts of the ring's arcs, shards * virtual_nodes of them, reach the driver.
    """
    points, owners = ring(shards, virtual_nodes)

    @F.arrow_udf("int")
    def arc_of(position: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(points, position.to_numpy(zero_copy_only=False)) % len(points), pa.int32())

    rows = rows.drop("shard", "slot", "hops")
    placed = lambda df: df.withColumn("_position", F.xxhash64(F.col(key))).withColumn("_arc", arc_of("_position"))
    loads = np.zeros(len(points), np.int64)
    for arc, count in placed(rows.select(key)).groupBy("_arc").count().collect():
        loads[arc] = count
    pieces = rows.sparkSession.createDataFrame(fill(loads, owners, shards), "_home int, _first long, _last long, shard int, _slot long, hops int")
    tie = F.xxhash64(*[F.col(f"`{name}`") for name, kind in rows.dtypes if not kind.startswith(("map", "variant"))])
    rank = F.row_number().over(Window.partitionBy("_arc").orderBy("_position", key, tie)) - 1
    return (
        placed(rows)
        .withColumn("_rank", rank.cast("long"))
        .join(F.broadcast(pieces), (F.col("_arc") == F.col("_home")) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_last")))
        .withColumn("slot", F.col("_slot") + F.col("_rank") - F.col("_first"))
        .select(*[F.col(f"`{name}`") for name in rows.columns], "shard", "slot", "hops")
    )
