"""Ragged arrays backed by flat NumPy arrays, used to exchange variable-length rows with Spark."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class Ragged:
    """A ragged numeric array in which row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Split `values` into consecutive rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from an Arrow list column, which must not contain nulls."""
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        return cls.from_lengths(
            column.flatten().to_numpy(), column.value_lengths().to_numpy()
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return self.offsets[1:] - self.offsets[:-1]

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.arange(len(self)).repeat(self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return Ragged.from_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        positions = np.flatnonzero(mask)
        return Ragged(self.values[positions], np.searchsorted(positions, self.offsets))

    def distinct(self) -> "Ragged":
        """Sort and deduplicate the values within each row."""
        values = self.values.copy()
        offsets = self.offsets.tolist()
        for start, end in zip(offsets, offsets[1:]):
            values[start:end].sort()
        is_run_start = run_start_mask(values)
        is_run_start[self.offsets[:-1][self.lengths > 0]] = True
        return Ragged(values, self.offsets).where(is_run_start)

    def sums(self) -> np.ndarray:
        """Sum the integers in each row, wrapping on overflow."""
        totals = np.zeros(len(self), self.values.dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        return totals


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.view(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    shifts = (starts - lengths.cumsum() + lengths).repeat(lengths)
    return shifts + np.arange(len(shifts))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices, each weighing at most `limit` plus its last item."""
    starts = np.flatnonzero(
        run_start_mask((np.cumsum(weights) - weights) // limit)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def rebatch_arrays(
    batches: Iterable[tuple[np.ndarray, ...]], min_size: int
) -> Iterator[list[np.ndarray]]:
    """Combine parallel arrays into batches of at least `min_size` rows; the last may be smaller."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch[0])
        if row_count >= min_size:
            combined, buffer, row_count = (
                [np.concatenate(column) for column in zip(*buffer)],
                [],
                0,
            )
            yield combined
    if row_count:
        yield [np.concatenate(column) for column in zip(*buffer)]


def pack_by_shard(shards: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack entries into one row of arrays per shard, far cheaper to shuffle than separate rows."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(run_start_mask(shards[order]))
    offsets = np.append(starts, len(shards))
    packed = {
        name: Ragged(values[order], offsets).to_arrow()
        for name, values in columns.items()
    }
    return pa.record_batch({"shard": shards[order[starts]].astype(np.int64), **packed})


def flatten_column(table: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    """Flatten an Arrow list column into a single NumPy array."""
    return pc.list_flatten(table[column]).to_numpy()
