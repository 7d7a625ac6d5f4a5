"""Tiled pairwise comparison within arbitrarily large groups, with bounded task size.

A member is a row of `group`, `node`, `size` and `home`. Members with `home` set are compared with
all other members of their group. Large groups are split into blocks, and each pair of blocks forms
a tile. Pairs are never shuffled: a tile emits one row per linked member. Replicated data grows
quadratically with group size, so it is shuffled in waves, each cleaned up before the next starts.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import chunk_by_weight, run_start_mask
from tillwise.llm.components import union_find
from tillwise.llm.tables import has_rows, stored, sum_column
from tillwise.plans.joins import join_lookup

# Target members per block. A block holds fewer if their total size would exceed BLOCK_SIZE.
BLOCK_MEMBERS = 1024
BLOCK_SIZE = 1 << 20
# Target size of the replicated rows per wave, raised to the total member size if that is larger.
WAVE_SIZE = 1 << 26

# Indices of a tile's query rows and of the candidate rows they are compared with.
Tile = tuple[np.ndarray, np.ndarray]
# Returns the matching row pairs in the given tiles. Each pair counts as a link of its first row.
Comparison = Callable[[pa.Table, list[Tile]], Iterable[tuple[np.ndarray, np.ndarray]]]


def link_groups(
    members: DataFrame, contents: DataFrame, compare: Comparison
) -> DataFrame:
    """Find links by comparing the members of each group pairwise.

    Args:
        members: Materialized group members.
        contents: One row per `node`, with the inputs to `compare` and its duplicate count `copies`.
        compare: Function that finds the matching pairs.

    Returns:
        A materialized DataFrame of `group`, `node`, `other` (a node in the same component) and
        `n_links`. These edges have the same connected components as the full set of links, and a
        node's `n_links` values sum to the total `copies` of the nodes it is linked to.
    """

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_tile(batches):
            groups, nodes, copies = (
                rows[name].to_numpy() for name in ("group", "node", "copies")
            )
            pairs = list(compare(rows, _split_into_tiles(rows)))
            if not pairs:
                continue
            left, right = map(np.concatenate, zip(*pairs))
            roots = union_find(len(nodes), left, right)
            counts = np.bincount(left, copies[right], len(nodes)).astype(np.int64)
            links = {
                "group": groups,
                "node": nodes,
                "other": nodes[roots],
                "n_links": counts,
            }
            yield pa.record_batch(links).filter((counts > 0) | (nodes[roots] != nodes))

    grids = _compute_grid_sizes(members)
    tiled = _assign_tiles(members, grids)
    n_waves = _count_waves(members, grids)
    wave_links = [
        stored(
            tiled.where(F.pmod("tile", F.lit(n_waves)) == wave)
            .join(contents, "node")
            .repartition("tile")
            .sortWithinPartitions("tile", "node")
            .mapInArrow(find_links, "group long, node long, other long, n_links long")
        )
        for wave in range(n_waves)
    ]
    return reduce(DataFrame.union, wave_links)


def connect_groups(
    members: DataFrame, contents: DataFrame, compare: Comparison
) -> DataFrame:
    """Like `link_groups` without `n_links`, but linear-time for a large group of near-duplicates.

    In a multi-block group, a small sample is first compared with all members. Members of the
    largest resulting component need not be compared with each other, so the second pass uses only
    the other members as queries, regardless of `home`. Nodes must be uniformly distributed hashes.
    """
    sizes = (
        members.where("home")
        .groupBy("group")
        .agg(F.sum(_member_weight()).alias("load"))
    )
    oversized = stored(sizes.where(F.col("load") > BLOCK_SIZE))
    if not has_rows(oversized):
        return link_groups(members, contents, compare).select("node", "other")

    # Sample the smallest node IDs so that all tiles pick the same root for a component.
    in_sample = F.col("node") / 2.0**64 + 0.5 < BLOCK_SIZE / 8 / F.col("load")
    seeded = join_lookup(members, oversized, "group").withColumn(
        "home", F.col("home") & in_sample
    )
    seed_links = link_groups(stored(seeded.select(members.columns)), contents, compare)
    components = seed_links.groupBy("group", "other").count()
    largest = stored(
        components.groupBy("group").agg(F.max_by("other", "count").alias("largest"))
    )
    connected = join_lookup(seed_links, largest, "group").where(
        F.col("other") == F.col("largest")
    )
    resolved = connected.select("group", "node", F.lit(True).alias("done")).distinct()
    is_query = F.when(F.col("load").isNull(), F.col("home")).otherwise(
        F.col("done").isNull()
    )
    remaining = (
        join_lookup(members, oversized, "group", "left")
        .join(resolved, ["group", "node"], "left")
        .withColumn("home", is_query)
    )
    remaining_links = link_groups(
        stored(remaining.select(members.columns)), contents, compare
    )
    return seed_links.unionByName(remaining_links).select("node", "other")


def _member_weight() -> Column:
    """Return the block capacity that a member uses."""
    return F.least(
        F.greatest("size", F.lit(BLOCK_SIZE // BLOCK_MEMBERS)), F.lit(BLOCK_SIZE)
    )


def _compute_grid_sizes(members: DataFrame) -> DataFrame:
    """Compute the grid `height`, `width` and replicated size (`copied`) per multi-tile group."""
    is_home = F.col("home")
    grids = members.groupBy("group").agg(
        F.ceil(F.sum(F.when(is_home, _member_weight())) / BLOCK_SIZE).alias("height"),
        F.ceil(F.sum(_member_weight()) / BLOCK_SIZE).alias("width"),
        F.sum("size").alias("size"),
        F.sum(F.when(is_home, F.col("size"))).alias("home_size"),
    )
    replicated = F.col("size") * F.col("height") + F.col("home_size") * (
        F.col("width") - 1
    )
    return stored(grids.where(F.col("width") > 1).withColumn("copied", replicated))


def _count_waves(members: DataFrame, grids: DataFrame) -> int:
    copied = sum_column(grids, "copied")
    return (
        1
        if copied <= WAVE_SIZE
        else 1 + copied // max(WAVE_SIZE, sum_column(members, "size"))
    )


def _assign_tiles(members: DataFrame, grids: DataFrame) -> DataFrame:
    """Replicate each member to a column of its group's tile grid, and to a row if `home` is set."""
    height = F.coalesce("height", F.lit(1))
    width = F.coalesce("width", F.lit(1))
    row = F.pmod("node", height)
    column = F.pmod("node", width)
    column_cells = F.transform(
        F.sequence(F.lit(0), height - 1), lambda i: i * width + column
    )
    row_cells = F.transform(F.sequence(F.lit(0), width - 1), lambda j: row * width + j)
    cells = F.when(F.col("home"), F.array_union(column_cells, row_cells)).otherwise(
        column_cells
    )
    return (
        join_lookup(members, grids.select("group", "height", "width"), "group", "left")
        .withColumn("cell", F.explode(cells))
        .select(
            F.xxhash64("group", "cell").alias("tile"),
            "group",
            "node",
            _member_weight().alias("load"),
            (F.col("home") & (F.floor(F.col("cell") / width) == row)).alias("seeks"),
            (F.col("cell") % width == column).alias("offered"),
        )
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by tile into small tables without splitting any tile."""
    pending = None
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([batch])
        rows = rows if pending is None else pa.concat_tables([pending, rows])
        starts = np.flatnonzero(run_start_mask(rows["tile"].to_numpy()))
        tile_weights = np.add.reduceat(rows["load"].to_numpy().astype(np.int64), starts)
        for chunk in chunk_by_weight(tile_weights[:-1], BLOCK_SIZE // 2):
            yield rows[starts[chunk.start] : starts[chunk.stop]]
        pending = rows[starts[-1] :]
    if pending is not None:
        yield pending


def _split_into_tiles(rows: pa.Table) -> list[Tile]:
    starts = np.flatnonzero(run_start_mask(rows["tile"].to_numpy()))[1:]
    sides = [np.flatnonzero(rows[name].to_numpy()) for name in ("seeks", "offered")]
    tiles = zip(*[np.split(side, np.searchsorted(side, starts)) for side in sides])
    return [
        (queries, candidates)
        for queries, candidates in tiles
        if len(queries) and len(candidates)
    ]
