"""K-means over customers, with many starts and values of k sharing each pass over the data.

MLlib fits one start at a time and cannot begin from given centres, so ten starts for seven values
of k cost it thousands of passes. Here a pass is one aggregation that advances every competing
clustering at once, from seeding to the end. Only centres and sums come back from it.
"""

import json
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numbers import as_double, deterministic_uniform
from tillwise.models.cluster_sums import cluster_sums
from tillwise.models.scaler import Point, Scaler, filter_clusterable
from tillwise.plans.materialize import persisted
from tillwise.schemas import DIMENSIONS
from tillwise.settings import DEFAULTS

Centres = tuple[Point, ...]

MAX_ITERATIONS = 300

# Every start is iterated to the first tolerance, and the best of them to the second.
_START_TOLERANCE, _FINAL_TOLERANCE = 1e-4, 1e-5
_EXACT = tuple(f"exact_{name}" for name in DIMENSIONS)


@dataclass(frozen=True)
class Clustering:
    """Centres in original units, and what one pass over the customers found out about them.

    Attributes:
        centres: One point per cluster.
        sizes: The number of customers nearest each centre.
        means: The mean of those customers; the centre itself if there are none.
        inertia: The sum of all customers' squared distances to their nearest centre.
        iterations: How often the centres were moved to get here.
    """

    centres: Centres
    sizes: tuple[int, ...]
    means: Centres
    inertia: float
    iterations: int


def nearest(distances: Column | str) -> Column:
    """The index of the smallest of an array of distances, the lowest index on a tie."""
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def fit(
    customers: DataFrame,
    scaler: Scaler,
    cluster_counts: Iterable[int],
    starts: int = DEFAULTS.starts,
    seed: int = DEFAULTS.seed,
) -> dict[int, Clustering]:
    """The best clustering of stored customers for each of the `cluster_counts`.

    Every start is seeded from, and iterated on, all customers. Where there are fewer distinct
    points than clusters, each point becomes a cluster.
    """
    counts = list(cluster_counts)
    with persisted(_ensure_parallelism(_prepare_points(customers))) as points:
        chains = _init_centres(points, scaler, max(counts), starts, seed)
        if not chains:
            return {k: Clustering((), (), (), 0.0, 0) for k in counts}
        seeded = sorted(
            {(k, tuple(sorted(chain[:k]))) for k in counts for chain in chains}
        )
        trials = _evaluate_candidates(
            points, scaler, [centres for _, centres in seeded]
        )
        best: dict[int, Clustering] = {}
        for (k, _), trial in zip(
            seeded, _run_lloyd_iterations(points, scaler, trials, _START_TOLERANCE)
        ):
            best[k] = min(
                best.get(k, trial),
                trial,
                key=lambda one: (0 in one.sizes, _rounded_inertia(one)),
            )
        return dict(
            zip(
                best,
                _run_lloyd_iterations(points, scaler, best.values(), _FINAL_TOLERANCE),
            )
        )


def refit(
    customers: DataFrame, scaler: Scaler, centres: Centres, tolerance: float = 1e-4
) -> Clustering:
    """Move `centres` to the means of their customers until they settle. Clusters keep their number.

    They have settled when the squared scaled moves of one iteration sum to `tolerance` or less.
    """
    with persisted(_prepare_points(customers)) as points:
        return _run_lloyd_iterations(
            points, scaler, _evaluate_candidates(points, scaler, [centres]), tolerance
        )[0]


def assign_each(
    customers: DataFrame, scaler: Scaler, candidates: Sequence[Centres]
) -> DataFrame:
    """A row per customer and `candidate`: its `centres`, their `distances`, and the `cluster`."""
    # The centres arrive as data, not as constants, so successive passes reuse the compiled code.
    listed = F.from_json(F.lit(json.dumps(candidates)), "array<array<array<double>>>")
    axes = range(len(DIMENSIONS))
    clusters = range(max(map(len, candidates), default=0))
    centres = [
        [f"get(centres, {cluster})[{axis}]" for axis in axes] for cluster in clusters
    ]
    return (
        customers.select("*", F.posexplode(listed).alias("candidate", "centres"))
        .withColumn("distances", scaler.squared_distances(centres))
        .withColumn("cluster", nearest("distances"))
    )


def _prepare_points(customers: DataFrame) -> DataFrame:
    """The measures as doubles for distances, and as they are for exact sums."""
    return filter_clusterable(customers).select(
        "customer_id",
        *[as_double(name).alias(name) for name in DIMENSIONS],
        *[F.col(name).alias(exact) for name, exact in zip(DIMENSIONS, _EXACT)],
    )


def _ensure_parallelism(points: DataFrame) -> DataFrame:
    """Spread points that fill few partitions, as each is measured against many centres."""
    slots = points.sparkSession.sparkContext.defaultParallelism
    return (
        points if points.rdd.getNumPartitions() >= slots else points.repartition(slots)
    )


def _rounded_inertia(clustering: Clustering) -> float:
    """The inertia without its last digits, which depend on the order of summation."""
    return float(f"{clustering.inertia:.9e}")


def _init_centres(
    points: DataFrame, scaler: Scaler, k: int, starts: int, seed: int
) -> list[Centres]:
    """Greedy k-means++ for all starts at once. The first centres of a chain seed any smaller k.

    Each next centre is the best of a few customers, drawn in proportion to their squared distance
    from the centres so far: every customer gets an exponential waiting time at that rate, from a
    hash of their id, and the shortest wins.
    """
    chains: list[Centres] = [()] * starts
    for step in range(k):
        offers = 2 + int(math.log(k)) if step else 1
        rate = F.array_min("distances") if step else F.lit(1.0)
        draw = deterministic_uniform(
            F.struct("customer_id", "candidate", "offer", F.lit(step)), seed
        )
        winners = (
            assign_each(points, scaler, chains)
            .withColumns({"rate": rate, "offer": F.explode(F.lit(list(range(offers))))})
            .withColumn("wait", F.try_divide(-F.log1p(-draw), "rate"))
            .groupBy("candidate", "offer")
            .agg(*[F.min_by(name, "wait") for name in DIMENSIONS])
        )
        grown = [
            (start, (*chains[start], tuple(point)))
            for start, _, *point in sorted(winners.collect())
            if None not in point
        ]
        if not grown:
            break
        if step:
            costs = map(
                _rounded_inertia,
                _evaluate_candidates(points, scaler, [centres for _, centres in grown]),
            )
            grown = [offer for _, offer in sorted(zip(costs, grown), reverse=True)]
        chains = [centres for _, centres in sorted(dict(grown).items())]
    return [chain for chain in chains if chain]


def _evaluate_candidates(
    customers: DataFrame,
    scaler: Scaler,
    candidates: Sequence[Centres],
    iterations: int = 0,
) -> list[Clustering]:
    """One pass over the customers, from which one row per candidate and cluster comes back."""
    clusters = cluster_sums(customers, scaler.scales, candidates, _EXACT)
    sizes = [[0] * len(centres) for centres in candidates]
    means = [list(centres) for centres in candidates]
    inertia = [0.0] * len(candidates)
    for candidate, cluster, size, spread, *sums in sorted(clusters.collect()):
        sizes[candidate][cluster] = size
        # The sums are exact, so the centres do not depend on how the rows are partitioned.
        means[candidate][cluster] = tuple(
            float(Fraction(total) / size) for total in sums
        )
        inertia[candidate] += spread
    return [
        Clustering(centres, tuple(sizes[i]), tuple(means[i]), inertia[i], iterations)
        for i, centres in enumerate(candidates)
    ]


def _run_lloyd_iterations(
    customers: DataFrame,
    scaler: Scaler,
    clusterings: Iterable[Clustering],
    tolerance: float,
) -> list[Clustering]:
    """Lloyd's iteration: each clustering stops after its first move within `tolerance`."""

    def squared_move(clustering: Clustering) -> float:
        return np.square(
            np.subtract(clustering.means, clustering.centres) / scaler.scales
        ).sum()

    current = dict(enumerate(clusterings))
    moving = list(current)
    for iteration in range(1, MAX_ITERATIONS + 1):
        unsettled = [i for i in moving if squared_move(current[i]) > tolerance]
        moved = _evaluate_candidates(
            customers, scaler, [current[i].means for i in moving], iteration
        )
        current.update(zip(moving, moved))
        moving = unsettled
        if not moving:
            break
    return list(current.values())
