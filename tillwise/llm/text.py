"""Hashing the words and characters of a column of texts, many texts at a time."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    mix64,
    chunk_by_weight,
    concat_ranges,
)

_CHUNK_BYTES = 1 << 18
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_text_chunks(
    texts: pa.Array, size: int = _CHUNK_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Runs of whole texts of about `size` bytes, with their rows. Nulls get no characters."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    for rows in chunk_by_weight(sizes + 1, size):
        yield rows, texts[rows].fill_null("")


@dataclass(frozen=True)
class Words:
    """Where the words of some texts lie in their UTF-8 bytes.

    A word is a run of anything but ASCII white space.
    """

    content: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Find the words of texts that are not null."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        content = b" ".join([b"", *encoded, b" " * 8])
        octets = np.frombuffer(content, np.uint8)
        is_space = (octets == 0x20) | (octets - np.uint8(0x09) <= 0x0D - 0x09)
        borders = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        starts, ends = borders[0::2].copy(), borders[1::2]
        text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])
        return cls(content, starts, ends - starts, np.searchsorted(starts, text_starts))

    def hashes(self) -> Ragged:
        """A 64-bit hash of each word, with A-Z taken for a-z, in one row per text."""
        content = self.content.lower()
        eight_bytes = np.ndarray(len(content) - 7, "<u8", content, strides=(1,))

        def pieces(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            piece = eight_bytes[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return mix64(piece + remaining.view(np.uint64) * GOLDEN_GAMMA)

        hashes = pieces(self.starts, self.lengths)
        long = np.flatnonzero(self.lengths > 8)
        further = (self.lengths[long] - 1) // 8
        word = long.repeat(further)
        skipped = 8 * concat_ranges(np.ones_like(long), further)
        rest = pieces(self.starts[word] + skipped, self.lengths[word] - skipped)
        hashes[long] += Ragged.from_lengths(rest, further).sums()
        return Ragged(hashes, self.offsets)


def to_code_points(texts: pa.Array) -> Ragged:
    """The code points of texts that are not null, each plus one so that none is zero."""
    content = "".join(texts.to_pylist()).encode("utf-32-le")
    points = np.frombuffer(content, "<u4") + np.uint32(1)
    return Ragged.from_lengths(points, pc.utf8_length(texts).to_numpy())


def shingles(tokens: Ragged, width: int) -> Ragged:
    """Hash every run of `width` tokens. A shorter row is one shingle, and one of no tokens none."""
    lengths = tokens.lengths
    padded_lengths = np.where(lengths > 0, np.maximum(lengths, width), 0)
    padded = np.zeros(padded_lengths.sum() + width - 1, np.uint64)
    size = len(padded) - width + 1
    padded[:size][_prefix_mask(padded_lengths, lengths)] = tokens.values

    hashes = padded[:size].copy()
    for position in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[position : position + size]
    counts = np.maximum(padded_lengths - width + 1, 0)
    return Ragged.from_lengths(
        mix64(hashes[_prefix_mask(padded_lengths, counts)]), counts
    )


def _prefix_mask(lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Mark the first `counts` values of rows of the given lengths."""
    runs = np.column_stack([counts, lengths - counts]).ravel()
    return np.tile([True, False], len(lengths)).repeat(runs)
