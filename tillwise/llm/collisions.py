"""Find the few keys shared by multiple owners in a large set of mostly unique keys."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.llm.arrays import (
    pack_by_shard,
    flatten_column,
    rebatch_arrays,
    mix64,
    run_start_mask,
)

POSTINGS_PER_SHARD = 500_000

PostingsFn = Callable[[pa.RecordBatch], Iterable[tuple[np.ndarray, np.ndarray]]]


def find_shared_keys(
    rows: DataFrame, postings_fn: PostingsFn, estimated_postings: int
) -> DataFrame:
    """Return the distinct (`key`, `owner`) pairs whose key has more than one owner.

    Postings are shuffled as arrays. Each chunk of a task sends one posting per key to that key's
    shard to detect collisions across chunks. Postings that already collide within the chunk are
    sent together to a salted shard, which spreads a hot key over all shards.

    Args:
        rows: Materialized input, so that a retried task produces the same chunks.
        postings_fn: Yields the keys and owners of a record batch as arrays of 64-bit hashes.
        estimated_postings: Approximate number of postings, used only to choose the shard count.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_shards = max(8 * parallelism, estimated_postings // POSTINGS_PER_SHARD)

    def shard_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in postings_fn(batch))
        for keys, owners in rebatch_arrays(parts, POSTINGS_PER_SHARD):
            is_representative, is_shared = _classify_postings(keys, owners)
            salt = mix64(owners.sum(keepdims=True))
            for mask, offset in ((is_representative, 0), (is_shared, salt)):
                shard_ids = (keys[mask] + offset) % num_shards
                yield pack_by_shard(shard_ids, keys=keys[mask], owners=owners[mask])

    def find_collisions(shard: pa.Table) -> pa.Table:
        keys = flatten_column(shard, "keys")
        owners = flatten_column(shard, "owners")
        _, is_shared = _classify_postings(keys, owners)
        return pa.table({"key": keys[is_shared], "owner": owners[is_shared]})

    return (
        rows.mapInArrow(
            shard_postings, "shard long, keys array<long>, owners array<long>"
        )
        .groupBy("shard")
        .applyInArrow(find_collisions, "key long, owner long")
        .distinct()
    )


def _classify_postings(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: one posting per key, and all postings of keys with multiple owners."""
    order = np.argsort(keys)
    starts = np.flatnonzero(run_start_mask(keys[order]))
    owners = owners[order]
    multi_owner = np.minimum.reduceat(owners, starts) != np.maximum.reduceat(
        owners, starts
    )
    is_representative, is_shared = np.zeros((2, len(keys)), bool)
    is_representative[order[starts]] = True
    is_shared[order[multi_owner.repeat(np.diff(starts, append=len(keys)))]] = True
    return is_representative, is_shared
