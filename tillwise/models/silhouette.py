"""A scalable approximation of the mean Euclidean silhouette score.

A point's silhouette compares its mean intra-cluster distance with its mean distance to the nearest
other cluster, so an exact result needs all pairwise distances. (MLlib avoids this by using squared
distances, which is a different metric.) Here each cluster is binned into a grid scaled to its own
spread, and distances are computed between cells. All points contribute, and since each cell is
represented by its mean, the error is second order in the cell width.

Cells widen in proportion to their distance from the cluster mean, so the cell count grows only
logarithmically with the cluster's extent. Cells stay distributed and are compared block by block.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numbers import clamped_mean, ratio
from tillwise.plans.materialize import checkpoint, checkpoint_to_parquet

TOLERANCE = 0.005

# Variance within cells of relative width w gives mean distances a relative error of about w^2 / 8.
_CELL_WIDTH = math.sqrt(8 * TOLERANCE)
_CELLS_PER_BLOCK = 2000
_DISTANCES_PER_BATCH = 100_000
_CLUSTER_KEYS = ["clustering", "cluster"]


def compute_silhouette_scores(
    points: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Return the customer count and mean silhouette per cluster and overall (null `cluster`).

    Args:
        points: Rows with double `feature_cols` and integer `clustering` and `cluster` columns.
            Multiple clusterings are scored in the same passes; each should have few clusters.
        feature_cols: The columns used to compute distances.

    The silhouette is null if a clustering has only one cluster.
    """
    # Building the grid takes several passes; checkpoint to avoid recomputing cluster assignments.
    labelled = checkpoint_to_parquet(points.select(*_CLUSTER_KEYS, *feature_cols))
    cells = checkpoint(_build_grid_cells(labelled, feature_cols))
    cell_keys = [*_CLUSTER_KEYS, "cell", "weight"]
    is_intra = F.col("other") == F.col("cluster")
    mean = ratio("distance", F.col("points") - is_intra.cast("long"))
    mean_distances = (
        _distance_sums(cells, feature_cols)
        .groupBy(*cell_keys, "other")
        .agg(F.sum("distance").alias("distance"), F.sum("points").alias("points"))
        .groupBy(cell_keys)
        .agg(
            F.min(F.when(is_intra, mean)).alias("own"),
            F.min(F.when(~is_intra, mean)).alias("rival"),
        )
    )
    intra, inter = F.col("own"), F.col("rival")
    score = F.when(
        inter.isNotNull(), F.zeroifnull(ratio(inter - intra, F.greatest(intra, inter)))
    )
    return mean_distances.groupingSets(
        [_CLUSTER_KEYS, ["clustering"]], *_CLUSTER_KEYS
    ).agg(
        F.sum("weight").alias("customers"),
        ratio(F.sum(score * F.col("weight")), F.sum("weight")).alias("silhouette"),
    )


def _build_grid_cells(points: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Bin each cluster into a grid scaled by its radius, the mean distance to the cluster mean.

    The mean distance from any location to the cluster's points is at least half that radius, so
    the cells are small relative to every mean distance they are used to compute.
    """
    # Both broadcast tables have one row per cluster.
    means = points.groupBy(_CLUSTER_KEYS).agg(
        *[F.avg(n).alias(f"mean_{n}") for n in feature_cols]
    )
    centred = points.join(F.broadcast(means), _CLUSTER_KEYS)
    deltas = [F.col(name) - F.col(f"mean_{name}") for name in feature_cols]
    radius = F.avg(F.sqrt(sum(delta * delta for delta in deltas))).alias("radius")
    scaled = centred.join(
        F.broadcast(centred.groupBy(_CLUSTER_KEYS).agg(radius)), _CLUSTER_KEYS
    )
    indices = [
        F.rint(F.asinh(F.zeroifnull(ratio(delta, "radius"))) / _CELL_WIDTH)
        for delta in deltas
    ]
    return scaled.groupBy(*_CLUSTER_KEYS, F.xxhash64(*indices).alias("cell")).agg(
        F.count("*").alias("weight"),
        *[clamped_mean(name).alias(name) for name in feature_cols],
        sum(map(F.var_pop, feature_cols)).alias("variance"),
    )


def _distance_sums(cells: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Return the point count and total distance per cell, block and `other` cluster."""
    max_cells = cells.groupBy("clustering").count().agg(F.max("count")).first()[0] or 1
    num_blocks = math.ceil(max_cells / _CELLS_PER_BLOCK)

    def sum_block_distances(left: pa.Table, right: pa.Table) -> pa.Table:
        labels = right["cluster"].to_numpy()
        clusters = np.unique(labels)
        weights = (labels[:, None] == clusters) * right["weight"].to_numpy()[:, None]
        left_matrix, right_matrix = (
            np.array([table[name].to_numpy() for name in ("variance", *feature_cols)])
            for table in (left, right)
        )
        sums = []
        num_batches = 1 + len(left) * len(right) // _DISTANCES_PER_BATCH
        for batch in np.array_split(left_matrix, num_batches, axis=1):
            # Only variance orthogonal to the line between two cells (about half) adds distance.
            squared_distances = np.add.outer(batch[0] / 2, right_matrix[0] / 2)
            for left_coords, right_coords in zip(batch[1:], right_matrix[1:]):
                squared_distances += np.subtract.outer(left_coords, right_coords) ** 2
            sums.append(np.sqrt(squared_distances) @ weights.astype(float))
        cell_idx, cluster_idx = np.indices((len(left), len(clusters))).reshape(2, -1)
        columns = {
            name: left[name].take(cell_idx)
            for name in (*_CLUSTER_KEYS, "cell", "weight")
        }
        columns |= {
            "other": clusters[cluster_idx],
            "points": weights.sum(axis=0)[cluster_idx],
        }
        return pa.table(columns | {"distance": np.concatenate(sums).ravel()})

    block = F.pmod("cell", F.lit(num_blocks)).cast("int")
    all_blocks = F.explode(F.lit(list(range(num_blocks))))
    tile_keys = ["clustering", "row", "column"]
    left_groups = cells.withColumns({"row": block, "column": all_blocks}).groupBy(
        tile_keys
    )
    right_groups = (
        cells.toDF(*cells.columns)
        .withColumns({"row": all_blocks, "column": block})
        .groupBy(tile_keys)
    )
    return left_groups.cogroup(right_groups).applyInArrow(
        sum_block_distances,
        "clustering int, cluster int, cell long, weight long, "
        "other int, points long, distance double",
    )
