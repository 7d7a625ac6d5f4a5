"""Connected components by distributed union-find.

Nodes are partitioned into shards. Each task runs union-find on the edges that touch its shard and
replaces them with parent pointers: from a node to the smallest node of its component in the same
shard, and from there to the component's root. Even a giant component therefore stays spread over
all shards, and its root has only one edge to each other shard.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.tables import has_rows, stored

EDGES_PER_SHARD = 1_000_000


def union_find(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given the edges `left`-`right`."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return roots


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each batch to one edge per node, to a smaller node, to avoid skew from hub nodes."""
    for batch in batches:
        nodes, inverse = np.unique(np.concatenate(batch.columns), return_inverse=True)
        roots = nodes[union_find(len(nodes), *np.split(inverse, 2))]
        yield pa.record_batch({"node": nodes, "parent": roots}).filter(nodes != roots)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its component's `root`, given the long columns `node` and `other`.

    The root is the component's smallest node. Nodes with no edge to another node are omitted.
    """
    pairs = edges.select("node", "other").where(F.col("node") != F.col("other"))
    pointers = stored(pairs.mapInArrow(_contract_edges, "node long, parent long"))
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_shards = max(parallelism, pointers.count() // EDGES_PER_SHARD)

    def merge_shard(key: tuple, rows: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        endpoints = np.concatenate([rows["node"].to_numpy(), rows["parent"].to_numpy()])
        nodes, inverse = np.unique(endpoints, return_inverse=True)
        child_idx, parent_idx = np.split(inverse, 2)
        roots = union_find(len(nodes), child_idx, parent_idx)
        shard_ids = nodes % num_shards
        _, first, group = np.unique(
            roots * num_shards + shard_ids, return_index=True, return_inverse=True
        )
        parents = np.where(first[group] == np.arange(len(nodes)), roots, first[group])
        owned = shard_ids == shard
        needed = owned.copy()
        needed[child_idx[owned[parent_idx]]] = True
        needed[parents[needed]] = True
        converged = np.full(len(nodes), np.array_equal(parents[child_idx], parent_idx))
        columns = [nodes, nodes[parents], nodes[roots], owned, needed, converged]
        return pa.table(
            columns, ["node", "parent", "root", "owned", "needed", "settled"]
        )

    def shuffle_and_merge(pointers: DataFrame, *shard_columns: str) -> DataFrame:
        shard = F.explode(
            F.array_distinct(
                F.array(*[F.pmod(c, F.lit(num_shards)) for c in shard_columns])
            )
        )
        return (
            pointers.where(F.col("node") != F.col("parent"))
            .select(shard.alias("shard"), "node", "parent")
            .groupBy("shard")
            .applyInArrow(
                merge_shard,
                "node long, parent long, root long, owned boolean, needed boolean, settled boolean",
            )
        )

    while True:
        state = stored(
            shuffle_and_merge(shuffle_and_merge(pointers, "node"), "node", "parent")
        )
        if not has_rows(state.where(~F.col("settled"))):
            return state.where("owned").select("node", "root")
        # Each edge went to two shards. To avoid duplicates, only its smaller node's shard keeps it.
        pointers = state.where("needed")


def min_per_component(edges: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Return each connected `node` with its component's minimum of `column` as `smallest`."""
    members = stored(
        connected_components(edges).join(nodes.select("node", column), "node")
    )
    minimums = stored(members.groupBy("root").agg(F.min(column).alias("smallest")))
    return members.join(minimums, "root").select("node", "smallest")


def assign_components(
    df: DataFrame, id_column: str, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Add `n_links` and `component_id` to rows whose exact duplicates were compared as one `node`.

    Args:
        df: Rows with `id_column` and `node`, which is null for rows excluded from matching.
        id_column: The column whose minimum within a component becomes the `component_id`.
        nodes: The result of `distinct_nodes`.
        edges: Materialized `node`, `other` and `n_links`, as returned by `tiles.link_groups`.
    """
    link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labels = stored(
        nodes.join(min_per_component(edges, nodes, "first"), "node", "left")
        .join(link_counts, "node", "left")
        .select(
            "node",
            (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
            F.coalesce("smallest", "first").alias("component_id"),
        )
    )
    return df.join(labels, "node", "left").withColumns(
        {
            "n_links": F.zeroifnull("n_links"),
            "component_id": F.coalesce("component_id", id_column),
        }
    )


def distinct_nodes(df: DataFrame, id_column: str, *extra_columns: str) -> DataFrame:
    """Deduplicate by `node`, with the minimum id (`first`), count (`copies`) and extra columns."""
    return stored(
        df.where(F.col("node").isNotNull())
        .groupBy("node")
        .agg(
            F.min(id_column).alias("first"),
            F.count("*").alias("copies"),
            *[F.first(name).alias(name) for name in extra_columns],
        )
    )
