"""Single-pass aggregation of points by nearest centre, for multiple candidate sets of centres."""

import sys
from collections.abc import Iterator, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType

from tillwise import schemas
from tillwise.models.scaler import Point
from tillwise.schemas import DIMENSIONS

# Small enough to fit in the CPU cache and to keep sums of 32-bit limbs exact in double precision.
_POINTS_PER_BATCH = 10_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def cluster_sums(
    points: DataFrame,
    scales: Point,
    candidates: Sequence[Sequence[Point]],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Compute `size`, `spread` and the totals of `sum_cols` per `candidate` and `cluster`.

    `points` must have the `DIMENSIONS` as doubles and contain no nulls. `spread` is the sum of
    squared scaled distances to the centre. Integer and decimal totals are exact. Each task emits
    one partial aggregate per cluster, so points are never replicated per candidate.
    """
    schema = schemas.schema(
        candidate=schemas.INT,
        cluster=schemas.INT,
        size=schemas.LONG,
        spread=schemas.DOUBLE,
        **{name: _get_sum_type(points.schema[name].dataType) for name in sum_cols},
    )
    arrow_schema = to_arrow_schema(schema)
    max_clusters = max(map(len, candidates), default=0)
    dtypes = {name: arrow_schema.field(name).type for name in sum_cols}

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shape = len(candidates), max_clusters
        sizes = np.zeros(shape, np.int64)
        spreads = np.zeros(shape)
        totals = {name: np.zeros(shape, object) for name in sum_cols}
        for batch in _slice_batches(batches):
            coords = [batch[name].to_numpy() for name in DIMENSIONS]
            limbs = [
                (name, *limb)
                for name in sum_cols
                for limb in _split_into_limbs(batch[name], dtypes[name])
            ]
            limb_sums = np.zeros((len(limbs), *shape))
            for candidate, centres in enumerate(candidates):
                clusters, distances = _find_nearest_centres(coords, scales, centres)
                sizes[candidate] += np.bincount(clusters, minlength=max_clusters)
                spreads[candidate] += np.bincount(clusters, distances, max_clusters)
                for sums, (_, _, values) in zip(limb_sums, limbs):
                    sums[candidate] = np.bincount(clusters, values, max_clusters)
            for sums, (name, weight, _) in zip(limb_sums, limbs):
                totals[name] += (
                    sums.astype(np.int64).astype(object) * weight if weight else sums
                )
        nonempty = sizes.nonzero()
        columns = [*nonempty, sizes[nonempty], spreads[nonempty]]
        columns += [
            _restore_decimal_scale(totals[name][nonempty], dtypes[name])
            for name in sum_cols
        ]
        yield pa.record_batch(columns, schema=arrow_schema)

    partials = points.select(*DIMENSIONS, *sum_cols).mapInArrow(
        aggregate_partition, schema
    )
    return partials.groupBy("candidate", "cluster").agg(
        *[F.sum(name).alias(name) for name in ("size", "spread", *sum_cols)]
    )


def _get_sum_type(dtype: DataType) -> DataType:
    if isinstance(dtype, DoubleType | FloatType):
        return schemas.DOUBLE
    return DecimalType(38, dtype.scale if isinstance(dtype, DecimalType) else 0)


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _POINTS_PER_BATCH):
            yield batch.slice(start, _POINTS_PER_BATCH)


def _find_nearest_centres(
    coords: Sequence[np.ndarray], scales: Point, centres: Sequence[Point]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's cluster (lowest index on ties) and squared distance, as in `Scaler`."""
    min_dist = np.full(len(coords[0]), np.inf)
    clusters = np.zeros(len(min_dist), np.min_scalar_type(len(centres)))
    delta, distances = np.empty((2, len(min_dist)))
    for cluster, centre in enumerate(centres):
        distances.fill(0)
        for values, centre_coord, scale in zip(coords, centre, scales):
            np.subtract(values, centre_coord, out=delta)
            delta /= scale
            distances += np.square(delta, out=delta)
        np.maximum(
            clusters,
            (distances < min_dist) * clusters.dtype.type(cluster),
            out=clusters,
        )
        np.minimum(min_dist, distances, out=min_dist)
    return clusters.astype(np.intp), min_dist


def _split_into_limbs(
    column: pa.Array, dtype: pa.DataType
) -> list[tuple[int | None, np.ndarray]]:
    """Split decimals into (weight, 32-bit limb) pairs. Doubles are not split and have no weight."""
    column = column.cast(dtype)
    if pa.types.is_floating(dtype):
        return [(None, column.to_numpy())]
    words = np.frombuffer(
        column.buffers()[1], "<u4", 4 * len(column), 16 * column.offset
    )
    *low_limbs, high_limb = words.reshape(-1, 4).T
    limbs = enumerate([*low_limbs, high_limb.astype(np.int32)])
    return [
        (1 << 32 * index, limb.astype(float)) for index, limb in limbs if limb.any()
    ]


def _restore_decimal_scale(totals: np.ndarray, dtype: pa.DataType) -> list:
    """Convert unscaled `_split_into_limbs` totals back to decimals. Doubles are unchanged."""
    if pa.types.is_floating(dtype):
        return totals.tolist()
    return [Decimal(f"{total}e-{dtype.scale}") for total in totals]
