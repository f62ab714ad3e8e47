"""Set intersection sizes: a sparse incidence matrix times its transpose, computed per row tile."""

from fractions import Fraction
from itertools import pairwise

import numpy as np

from salesops.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    chunk_slices,
    concat_ranges,
    run_start_mask,
)

_MAX_CHUNK_WORDS = 128 * 1024


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a threshold to a fraction, so rounding cannot drop a pair that is exactly on it."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"A similarity threshold is above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


class OverlapCounter:
    """Computes intersection sizes for pairs of sets in the same tile.

    Each row of `sets` must be free of duplicates, and `tiles` gives each row's tile index,
    ascending from 0. Only elements shared by several sets in a tile get a column in it. Rows are
    stored as bitsets of 64-bit words, so an intersection size is the popcount of a few words.
    """

    def __init__(self, sets: Ragged, tiles: np.ndarray):
        tile_offsets = sets.offsets[
            np.append(np.flatnonzero(run_start_mask(tiles)), len(tiles))
        ]
        order = np.repeat(tile_offsets[:-1], np.diff(tile_offsets))
        for start, end in pairwise(tile_offsets.tolist()):
            order[start:end] += sets.values[start:end].argsort()
        is_run_start = np.append(run_start_mask(sets.values[order]), True)
        is_run_start[tile_offsets] = True
        is_shared = ~(is_run_start[:-1] & is_run_start[1:])
        is_new_column = is_run_start[:-1] & is_shared
        columns_per_tile = Ragged(is_new_column, tile_offsets).sums()
        rows = sets.rows()[order[is_shared]]
        columns = (
            np.cumsum(is_new_column[is_shared])
            - 1
            - sizes_to_offsets(columns_per_tile)[tiles][rows]
        )

        self._widths = ((columns_per_tile + 63) // 64)[tiles]
        self._starts = sizes_to_offsets(self._widths)
        self._words = np.zeros(self._starts[-1], np.uint64)
        bits = np.uint64(1) << (columns & 63).astype(np.uint64)
        np.add.at(self._words, self._starts[rows] + (columns >> 6), bits)

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the intersection size for each pair of distinct rows in the same tile."""
        counts = np.zeros(len(left), np.int64)
        widths = self._widths[left]
        for chunk in chunk_slices(widths, _MAX_CHUNK_WORDS):
            intersection = self._words[
                concat_ranges(self._starts[left[chunk]], widths[chunk])
            ]
            intersection &= self._words[
                concat_ranges(self._starts[right[chunk]], widths[chunk])
            ]
            counts[chunk] = Ragged(
                np.bitwise_count(intersection), sizes_to_offsets(widths[chunk])
            ).sums()
        return counts

    def jaccard_reaches(
        self, share: Fraction, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs whose Jaccard similarity is at least `share`.

        The two set `sizes` determine a pair's minimum overlap. If that exceeds the size of the
        smaller set, the pair is pruned without computing its intersection.
        """
        size_sums = sizes[left] + sizes[right]
        min_overlap = -(
            -size_sums * share.numerator // (share.numerator + share.denominator)
        )
        is_match = np.minimum(sizes[left], sizes[right]) >= min_overlap
        is_match[is_match] = (
            self.between(left[is_match], right[is_match]) >= min_overlap[is_match]
        )
        return is_match
