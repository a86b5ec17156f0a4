"""Connected components of many small graphs, one graph per group.

Each group (for example one document) holds its nodes and links; groups are
hash-partitioned by key and each is solved in one task with a union-find over
Arrow columns, which keep 64-bit ids exact beside nulls. This suits graphs that
are bounded by one record's size.
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Executors get this module's functions by value, so they need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _solve(group_cols: list[str]):
    def solve(group: pa.Table) -> pa.Table:
        parent: dict[int | None, int | None] = {}

        def find(node):
            while (above := parent.setdefault(node, node)) != node:
                parent[node] = parent[above]
                node = above
            return node

        for a, b in zip(group["a"].to_pylist(), group["b"].to_pylist(), strict=True):
            parent[find(a)] = find(b)
        members: dict = {}
        for node in list(parent):
            members.setdefault(find(node), []).append(node)
        rows = []
        for nodes in members.values():
            smallest = min((n for n in nodes if n is not None), default=None)
            rows += [(node, smallest, len(nodes)) for node in nodes]
        found = {
            name: pa.array(values, pa.int64())
            for name, values in zip(("node", "component_id", "component_size"), zip(*rows), strict=True)
        }
        keys = {c: pa.array([group[c][0].as_py()] * len(rows), group[c].type) for c in group_cols}
        return pa.table(keys | found)

    return solve


def connected_components(
    nodes: DataFrame, links: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Label every node with the smallest node id of its component and its size.

    nodes: group columns + `node` (bigint). links: group columns + `link_a`,
    `link_b`; a link with a null end is ignored. Returns group columns + node,
    component_id, component_size. A null node is a node of its own.
    """
    # A node is a link to itself, so that every node is labelled.
    both = nodes.select(*group_cols, F.col("node").alias("a"), F.col("node").alias("b")).unionByName(
        links.where("link_a is not null and link_b is not null").select(
            *group_cols, F.col("link_a").alias("a"), F.col("link_b").alias("b")
        )
    )
    schema = T.StructType(
        [nodes.schema[c] for c in group_cols]
        + [T.StructField(c, T.LongType()) for c in ("node", "component_id", "component_size")]
    )
    return both.groupBy(*group_cols).applyInArrow(_solve(group_cols), schema)
