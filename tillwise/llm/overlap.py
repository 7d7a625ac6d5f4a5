"""Exact pairwise Jaccard similarity between the sets in a tile."""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import cache
from itertools import product
from operator import ne

import numpy as np
import pyarrow as pa

from tillwise.llm.arrays import Ragged, chunk_by_weight, concat_ranges
from tillwise.llm.tiles import Comparison, Tile

# Most tiles have so few pairs that comparing them individually is faster.
_SMALL_PAIR_COUNT = 16
# Elements found in more sets than this are counted by matrix multiplication instead of per pair.
_RARE_ELEMENT_THRESHOLD = 24
_PAIR_BATCH_SIZE = 1 << 20
_COLUMN_BATCH_SIZE = 2048


def to_exact_fraction(threshold: float) -> Fraction:
    """Convert a threshold to its intended fraction so comparisons can use integer arithmetic."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def jaccard_comparison(
    build_sets: Callable[[pa.Table], Ragged], threshold: Fraction
) -> Comparison:
    """Build a comparison that links distinct nodes with Jaccard similarity >= `threshold`."""

    def compare(
        table: pa.Table, tiles: list[Tile]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        sets = build_sets(table)
        sizes = sets.lengths
        elements = np.split(sets.values, sets.offsets[1:-1])

        def is_similar(overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
            return (
                overlaps * threshold.denominator
                >= (size_sums - overlaps) * threshold.numerator
            )

        small_tile_pairs = []
        for queries, candidates in tiles:
            if len(queries) * len(candidates) <= _SMALL_PAIR_COUNT:
                small_tile_pairs += [
                    pair
                    for pair in product(queries.tolist(), candidates.tolist())
                    if ne(*pair)
                ]
                continue
            overlaps = intersection_sizes(sets.take(queries), sets.take(candidates))
            match_mask = is_similar(overlaps, sizes[queries, None] + sizes[candidates])
            left, right = (match_mask & (queries[:, None] != candidates)).nonzero()
            yield queries[left], candidates[right]

        count_overlap = cache(
            lambda i, j: len(np.intersect1d(elements[i], elements[j], True))
        )
        overlaps = np.array(
            [count_overlap(*sorted(pair)) for pair in small_tile_pairs], np.int64
        )
        left, right = np.array(small_tile_pairs, np.int64).reshape(-1, 2).T
        match_mask = is_similar(overlaps, sizes[left] + sizes[right])
        yield left[match_mask], right[match_mask]

    return compare


def intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the matrix of intersection sizes between the sets in `left` and those in `right`."""
    left_order = left.values.argsort()
    right_order = right.values.argsort()
    left_values = left.values[left_order]
    left_rows = left.rows[left_order]
    right_values = right.values[right_order]
    right_rows = right.rows[right_order]
    match_starts = right_values.searchsorted(left_values)
    counts = right_values.searchsorted(left_values, "right") - match_starts
    is_frequent = counts > _RARE_ELEMENT_THRESHOLD

    sizes = np.zeros((len(left), len(right)), np.int64)
    rare_counts = np.where(is_frequent, 0, counts)
    for batch in chunk_by_weight(rare_counts, _PAIR_BATCH_SIZE):
        rows = left_rows[batch].repeat(rare_counts[batch])
        flat_indices = (
            rows * len(right)
            + right_rows[concat_ranges(match_starts[batch], rare_counts[batch])]
        )
        sizes += np.bincount(flat_indices, minlength=sizes.size).reshape(sizes.shape)
    if not is_frequent.any():
        return sizes

    starts, first_indices, columns = np.unique(
        match_starts[is_frequent], return_index=True, return_inverse=True
    )
    left_rows = left_rows[is_frequent]
    counts = counts[is_frequent][first_indices]
    for offset in range(0, len(starts), _COLUMN_BATCH_SIZE):
        batch = slice(offset, offset + _COLUMN_BATCH_SIZE)
        width = len(starts[batch])
        left_slice = slice(*columns.searchsorted([batch.start, batch.stop]))
        left_indicators = np.zeros((len(left), width), np.float32)
        right_indicators = np.zeros((width, len(right)), np.float32)
        left_indicators[left_rows[left_slice], columns[left_slice] - offset] = 1
        right_indicators[
            np.arange(width).repeat(counts[batch]),
            right_rows[concat_ranges(starts[batch], counts[batch])],
        ] = 1
        sizes += (left_indicators @ right_indicators).astype(np.int64)
    return sizes
