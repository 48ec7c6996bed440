"""Move a table of documents to shards of new capacities while moving the fewest bytes.

1. The present shards are summed by block: documents of one shard and like size,
   split further by a hash.  There are at most ``shards * 64 * PARTS`` blocks,
   however many documents.
2. A minimum-cost flow from present shards to new capacities says how many
   bytes go from where to where.  Bytes that stay cost nothing.
3. Whole blocks fill those flows, largest first, so that the small ones even
   out what is left.
4. Only shards that lose or gain a block are written anew.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from assay.llm.words import settle
from assay.session import scratch_dir

#: Hash parts that documents of one shard and size class are dealt to.
PARTS = 64
#: Bytes that a document takes besides its text.
OVERHEAD = 16


def cheapest_flow(supplies: Sequence[int], capacities: Sequence[int], cost: np.ndarray) -> np.ndarray:
    """``flow[i, j]``: units from supply i to capacity j, all supplies placed, at the least total cost.

    Sends units along the cheapest path that is still open (Bellman-Ford),
    which may take back earlier flows.
    """
    n, m = len(supplies), len(capacities)
    if sum(capacities) < sum(supplies):
        raise ValueError("the capacities are below the supplies")
    flow, left, room = np.zeros((n, m), dtype=np.int64), np.array(supplies, dtype=np.int64), np.array(capacities, dtype=np.int64)
    while left.any():
        to_supply = np.where(left > 0, 0.0, np.inf)
        to_shard, via_supply, via_shard = np.full(m, np.inf), np.full(m, -1), np.full(n, -1)
        while True:
            reach = to_supply[:, None] + cost
            best = reach.argmin(axis=0)
            nearer = reach[best, np.arange(m)] < to_shard - 1e-9
            to_shard, via_supply = np.where(nearer, reach[best, np.arange(m)], to_shard), np.where(nearer, best, via_supply)
            back = np.where(flow > 0, to_shard[None, :] - cost, np.inf)
            best = back.argmin(axis=1)
            closer = back[np.arange(n), best] < to_supply - 1e-9
            to_supply, via_shard = np.where(closer, back[np.arange(n), best], to_supply), np.where(closer, best, via_shard)
            if not nearer.any() and not closer.any():
                break
        shard = int(np.where(room > 0, to_shard, np.inf).argmin())
        steps, at = [], shard
        while True:
            supply = int(via_supply[at])
            steps.append((supply, at))
            if via_shard[supply] < 0:
                break
            at = int(via_shard[supply])
            steps.append((supply, at))
        units = min(int(left[supply]), int(room[shard]), *(int(flow[s]) for s in steps[1::2]))
        for k, step in enumerate(steps):
            flow[step] += units if k % 2 == 0 else -units
        left[supply] -= units
        room[shard] -= units
    return flow


def assign_blocks(blocks: Sequence[tuple[int, int, int, int]], capacities: Sequence[int]) -> list[tuple[int, int, int, int]]:
    """``(present, kind, part, shard)`` for blocks given as ``(present, kind, part, bytes)``."""
    held, shards = defaultdict(int), len(capacities)
    for present, _, _, size in blocks:
        held[present] += size
    supplies = [held[i] for i in range(max([shards - 1, *held]) + 1)]
    cost = 1.0 - np.eye(len(supplies), shards)
    flow = cheapest_flow(supplies, capacities, cost)
    # A heap for each present shard of what it still has to send; staying wins among equals.
    open_flows = [[(-int(f), j != i, j) for j, f in enumerate(row) if f] for i, row in enumerate(flow)]
    for heap in open_flows:
        heapq.heapify(heap)
    placed = []
    for present, kind, part, size in sorted(blocks, key=lambda b: (-b[3], b[:3])):
        most, away, shard = open_flows[present][0]
        heapq.heapreplace(open_flows[present], (most + size, away, shard))
        placed.append((present, kind, part, shard))
    return placed


def reshard(docs: DataFrame, shards: int = 40, present: Column | None = None) -> DataFrame:
    """The rows of ``docs`` with ``shard`` (0 to ``shards - 1``, near equal in bytes) and ``slot`` (from 0, without gaps).

    ``present`` is the shard that holds a document now, a number from 0; by
    default the table's own files, dealt to the shards by name, are the
    present shards.  A document counts its UTF-8 bytes and ``OVERHEAD``; a null
    text has none.  Repeated rows each take a slot.  Columns of ``docs`` named
    ``shard`` or ``slot`` are replaced.  An empty table gives an empty result.
    """
    present = F.pmod(F.xxhash64(F.input_file_name()), F.lit(shards)) if present is None else present
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + OVERHEAD
    keys = [present.cast("int").alias("_present"), F.floor(F.log2(size)).cast("int").alias("_kind"),
            F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int").alias("_part")]
    blocks = docs.select(*keys, size.alias("size")).groupBy("_present", "_kind", "_part").agg(F.sum("size")).collect()
    total = sum(b[3] for b in blocks)
    placed = assign_blocks([tuple(b) for b in blocks], [total // shards + (i < total % shards) for i in range(shards)])
    changed = {s for present_shard, _, _, shard in placed if present_shard != shard for s in (present_shard, shard)}

    spark, own = docs.sparkSession, [c for c in docs.columns if c not in ("shard", "slot")]
    where = spark.createDataFrame(placed or [(0, 0, 0, 0)], "_present int, _kind int, _part int, shard int")
    # Blocks are bounded by their definition, so their table can go to every task.
    moved = docs.select(*[F.col(f"`{c}`") for c in own], *keys).join(F.broadcast(where), ["_present", "_kind", "_part"])
    counts = settle(moved.groupBy("shard", "_present", "_kind", "_part").agg(F.count("*").alias("_rows")))
    block = ["shard", "_present", "_kind", "_part"]
    offsets = counts.withColumn("_before", F.sum("_rows").over(W.partitionBy("shard").orderBy(*block[1:])) - F.col("_rows")).drop("_rows")
    ordered = moved.repartitionByRange(*block).join(F.broadcast(offsets), block) \
        .withColumn("slot", F.col("_before") + F.row_number().over(W.partitionBy(*block).orderBy("doc_id")) - 1)
    affected = F.col("shard").isin(sorted(changed)) if changed else F.lit(False)
    folder = scratch_dir(spark, "shards")
    ordered.where(affected).select(*own, "slot", "shard").write.partitionBy("shard").parquet(folder)
    written = spark.read.schema(ordered.select(*own, "slot", "shard").schema).parquet(folder)
    unchanged = ordered.where(~affected).select(*own, "slot", "shard")
    return written.select(*own, "shard", "slot") if len(changed) == shards else \
        written.unionByName(unchanged).select(*own, "shard", "slot")
