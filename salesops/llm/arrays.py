"""Array helpers for the work inside tasks: ragged rows, hashing, and words."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Ragged(NamedTuple):
    """Rows of differing length: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array, dtype: type = np.uint8) -> "Ragged":
        """A text or binary column, read as numbers of one type. A null is an empty row."""
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.Array) -> "Ragged":
        """A column of lists of numbers. A null is an empty row."""
        sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
        return cls(
            column.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def sums(self, dtype: type = np.int64) -> np.ndarray:
        totals = np.zeros(len(self.offsets) - 1, dtype)
        filled = self.sizes > 0
        totals[filled] = np.add.reduceat(
            self.values, self.offsets[:-1][filled], dtype=dtype
        )
        return totals

    def where(self, keep: np.ndarray) -> "Ragged":
        return Ragged(
            self.values[keep], sizes_to_offsets(Ragged(keep, self.offsets).sums())
        )

    def distinct(self) -> "Ragged":
        """Each row's values in ascending order, without repeats."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_new = run_start_mask(values)
        is_new[self.offsets[:-1][self.sizes > 0]] = True
        return Ragged(values, self.offsets).where(is_new)

    def to_bytes(self) -> pa.Array:
        """A binary column with each row's values as they lie in memory."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int64)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def matrix_to_ragged(matrix: np.ndarray) -> Ragged:
    return Ragged(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """`counts[i]` consecutive numbers from each `starts[i]`, joined into one array."""
    offsets = sizes_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any of the columns."""
    is_new = np.ones(len(columns[0]), bool)
    is_new[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return is_new


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into stretches whose sizes add up to less than `limit` plus that of the last."""
    starts = np.flatnonzero(run_start_mask(sizes_to_offsets(sizes)[:-1] // limit))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def mix64(numbers: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, with the finalizer of SplitMix64."""
    mixed = numbers.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    mixed ^= mixed >> 31
    return mixed


def word_spans(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Where the words of each text start, and their lengths. ASCII white space parts words."""
    inside = (texts.values != 32) & (texts.values - np.uint8(9) > 4)
    joined = np.zeros(len(inside) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[texts.offsets] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    lasts = np.flatnonzero(inside & ~joined[1:])
    return Ragged(starts, np.searchsorted(starts, texts.offsets)), lasts + 1 - starts


def hash_spans(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """A 64-bit hash of each span of some bytes, read eight at a time."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    eight_bytes_at = np.ndarray(len(content), "<u8", padded, strides=(1,))
    counts = (lengths + 7) // 8
    skipped = 8 * concat_ranges(np.zeros_like(counts), counts)
    remaining = np.repeat(lengths, counts) - skipped
    parts = eight_bytes_at[np.repeat(starts, counts) + skipped]
    parts &= _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    placed = mix64(mix64(parts) + remaining.astype(np.uint64) * GOLDEN_RATIO_64)
    return Ragged(placed, sizes_to_offsets(counts)).sums(np.uint64)


def hash_words(column: pa.Array) -> Ragged:
    """A 64-bit hash of each word of each text, with A to Z in lower case."""
    texts = Ragged.of_bytes(pc.ascii_lower(column))
    starts, lengths = word_spans(texts)
    return Ragged(hash_spans(texts.values, starts.values, lengths), starts.offsets)


def hash_shingles(tokens: Ragged, width: int) -> Ragged:
    """A 64-bit hash of every `width` tokens in a row. A shorter row, unless empty, makes one."""
    sizes = tokens.sizes
    counts = np.where(sizes > 0, np.maximum(sizes - width + 1, 1), 0)
    padded = np.insert(tokens.values, np.repeat(tokens.offsets[1:], width), 0)
    hashes = np.zeros(max(len(padded) - width, 0), np.uint64)
    for step in range(width):
        hashes *= GOLDEN_RATIO_64
        hashes ^= hashes >> 32
        hashes += padded[step : step + len(hashes)]
    firsts = tokens.offsets[:-1] + width * np.arange(len(sizes))
    return Ragged(
        mix64(hashes[concat_ranges(firsts, counts)]), sizes_to_offsets(counts)
    )
