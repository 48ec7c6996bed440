"""Connected components of a graph given as an edge table.

Alternates two steps until nothing changes: every node passes its smallest
neighbour on to its larger neighbours, then to its smaller ones.  Edges shrink
into stars around each component's smallest node in a number of rounds that
grows with the logarithm of the component's size.  A node with very many
neighbours only ever meets its own minimum, through a join that adaptive
execution may split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay.llm.words import settle


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``(node, component)`` for every node on an edge; ``component`` is its smallest reachable node.

    Edges with a null end and edges from a node to itself are ignored.  An
    empty table gives an empty result.
    """
    pairs = edges.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("near")) \
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("node") != F.col("near"))).distinct()
    pairs = settle(pairs)
    state = _state(pairs)
    while state[0]:
        pairs = settle(_to_smaller(_to_larger(pairs)))
        before, state = state, _state(pairs)
        if state == before:
            break
    return pairs.select("node", F.col("near").alias("component")) \
        .unionByName(pairs.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct())


def _state(pairs: DataFrame) -> tuple:
    """Row count and an order-free digest; equal states mean equal edge sets."""
    row = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "near")),
                    F.sum(F.xxhash64("near", "node").cast("decimal(38,0)"))).first()
    return tuple(row)


def _to_larger(pairs: DataFrame) -> DataFrame:
    """Each node's larger neighbours, tied to the smallest node around it."""
    around = pairs.unionByName(pairs.select(F.col("near").alias("node"), F.col("node").alias("near")))
    least = around.groupBy("node").agg(F.min("near").alias("least"))
    larger = pairs.select(F.col("near").alias("node"), F.col("node").alias("other"))
    # The smaller end of an edge hands its minimum to the larger end.
    return larger.join(least, "node") \
        .select(F.col("other").alias("node"), F.least("node", "least").alias("near")).distinct()


def _to_smaller(pairs: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours, tied to the smallest of them."""
    least = pairs.groupBy("node").agg(F.min("near").alias("least"))
    moved = pairs.join(least, "node").where(F.col("near") != F.col("least")) \
        .select(F.col("near").alias("node"), F.col("least").alias("near"))
    return moved.unionByName(least.select("node", F.col("least").alias("near"))).distinct()
