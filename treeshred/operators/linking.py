"""Connected components of one graph of any size, as rounds of joins over its edges."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeshred.sinks.locations import written

# Executors get this module's functions by value, so they need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link every node of a partition to the smallest one it reaches within the partition."""
    root: dict[int, int] = {}

    def find(node: int) -> int:
        while (above := root.setdefault(node, node)) != node:
            root[node] = root[above]
            node = above
        return node

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    nodes = [node for node in root if find(node) != node]
    yield pa.RecordBatch.from_pydict({"a": pa.array(map(find, nodes), pa.int64()), "b": pa.array(nodes, pa.int64())})


def linked_components(edges: DataFrame) -> DataFrame:
    """(node, component_id) of every node that is not its component's smallest.

    `edges` has the long columns a and b. Each round links all neighbours of a node to
    the smallest of them, first the larger ones, then the others, until nothing changes:
    every edge then leads to the smallest.
    """

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        joined = both.join(least, "a")
        moved = joined.where("b > a" if larger else "b < a").select(F.col("least").alias("a"), "b")
        if not larger:
            moved = moved.union(least.select(F.col("least").alias("a"), F.col("a").alias("b")))
        return moved.where("a <> b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = written(edges.mapInArrow(_contracted, "a long, b long"), "component-edges")
    before = state(edges)
    while before[0]:
        edges = written(star(star(edges, larger=True), larger=False), "component-edges")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component_id"))
