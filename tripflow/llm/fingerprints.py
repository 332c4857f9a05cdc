"""Compact document fingerprints for estimating the Jaccard similarity of two texts.

One-permutation MinHash (Li, Owen and Zhang, 2012) hashes each shingle once and keeps the minimum of
each bin. Empty bins are filled by optimal densification (Shrivastava, 2017), and only the lowest bits
of each bin are stored (Li and König, 2010).
"""

import itertools
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.texts import (
    to_list_array,
    mix64,
    apply_text_kernel,
    bounds_to_segment_ids,
    shingle_hashes,
)

_EMPTY_BIN = np.uint64(1 << 63)


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares fingerprints of ``bins * bits`` bits. Comparison requires identical settings."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8)
            or self.bins < 64
            or self.bins % 64
            or self.shingle_words < 1
        ):
            raise ValueError(
                "bits must be 1, 2, 4 or 8, bins a multiple of 64, and shingles at least one word"
            )

    def add_to(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
    ) -> DataFrame:
        """Add the fingerprint of ``text_col`` as an array of 64-bit words, without a shuffle.

        The fingerprint depends only on the text, normalized for whitespace and ASCII case, so duplicate rows
        get the same one. A text shorter than a shingle is one shingle. Null or wordless texts get all zeros.
        """
        return docs.withColumn(output_col, self.of_column(text_col))

    def of_column(self, text_col: str = "text") -> Column:
        """Return the fingerprint column expression used by ``add_to``."""
        return apply_text_kernel(self.of_texts, "array<long>", text_col)

    def likeness(self, left: str | Column, right: str | Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) from two fingerprints; null if either is null.

        Corrects for chance collisions: bins of unrelated texts match with probability ``1 / 2 ** bits``.
        """
        low_bit_mask = F.lit(
            sum(1 << offset for offset in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        ).cast("long")

        def count_mismatched_bins(left_word: Column, right_word: Column) -> Column:
            shifted = (
                F.shiftright(left_word.bitwiseXOR(right_word), shift)
                for shift in range(self.bits)
            )
            return F.bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(low_bit_mask)
            )

        num_mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatched_bins),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        estimate = 1 - num_mismatches / (self.bins * (1 - 0.5**self.bits))
        return F.when(estimate < 0, 0.0).otherwise(estimate)

    def of_texts(self, texts: pa.Array) -> pa.Array:
        """Compute the fingerprints of an Arrow array of texts."""
        bounds, hashes = shingle_hashes(texts, self.shingle_words)
        bins = (
            (hashes >> np.uint64(32)) * np.uint64(self.bins) >> np.uint64(32)
        ).astype(np.int64)
        min_hashes = np.full(len(texts) * self.bins, _EMPTY_BIN)
        np.minimum.at(
            min_hashes,
            bounds_to_segment_ids(bounds) * self.bins + bins,
            hashes >> np.uint64(1),
        )
        densified = self._densified(min_hashes.reshape(-1, self.bins))
        # Mix in the bin index so that bins filled from the same donor don't have correlated collisions.
        low_bits = (
            mix64(densified + np.arange(self.bins, dtype=np.uint64)).astype(np.uint8)
            & (1 << self.bits) - 1
        )
        low_bits[np.diff(bounds) == 0] = 0
        shifted = low_bits.reshape(-1, 8 // self.bits) << np.arange(
            0, 8, self.bits, dtype=np.uint8
        )
        packed_words = shifted.sum(axis=1, dtype=np.uint8).view("<i8")
        return to_list_array(
            np.arange(len(texts) + 1) * (self.bins * self.bits // 64), packed_words
        )

    def _densified(self, min_hashes: np.ndarray) -> np.ndarray:
        """Fill each empty bin from the first non-empty bin in its pseudorandom probe sequence, shared by all texts.

        Sparse rows would need many probes, so for those it is faster to look up which non-empty bin comes first.
        """
        filled_counts = np.count_nonzero(min_hashes != _EMPTY_BIN, axis=1)
        for count in np.unique(
            filled_counts[(filled_counts > 0) & (filled_counts**2 < self.bins)]
        ):
            min_hashes[filled_counts == count] = _densify_sparse_rows(
                min_hashes[filled_counts == count]
            )
        is_empty = min_hashes == _EMPTY_BIN
        rows, bins = np.nonzero(is_empty & ~is_empty.all(axis=1, keepdims=True))
        attempts = itertools.count()
        while len(rows):
            donors = _probe_donor_bins(self.bins, next(attempts))[bins]
            has_donor = ~is_empty[rows, donors]
            min_hashes[rows[has_donor], bins[has_donor]] = min_hashes[
                rows[has_donor], donors[has_donor]
            ]
            rows, bins = rows[~has_donor], bins[~has_donor]
        return min_hashes


def _probe_donor_bins(num_bins: int, attempt: int) -> np.ndarray:
    """Return the donor bin that each bin probes on the given attempt."""
    return (
        mix64(np.arange(num_bins) + attempt * num_bins) % np.uint64(num_bins)
    ).astype(np.int64)


@cache
def _first_probe_attempts(num_bins: int) -> np.ndarray:
    """Return a ``[donor, bin]`` matrix of the first attempt at which each bin probes each donor.

    The diagonal is -1, so a bin's own value takes precedence.
    """
    sentinel = np.iinfo(np.int32).max
    first_attempts = np.full((num_bins, num_bins), sentinel, np.int32)
    bins = np.arange(num_bins)
    first_attempts[bins, bins] = -1
    attempt = 0
    num_remaining = num_bins * (num_bins - 1)
    while num_remaining:
        donors = _probe_donor_bins(num_bins, attempt)
        new_probes = np.flatnonzero(first_attempts[donors, bins] == sentinel)
        first_attempts[donors[new_probes], new_probes] = attempt
        attempt = attempt + 1
        num_remaining = num_remaining - len(new_probes)
    return first_attempts


def _densify_sparse_rows(min_hashes: np.ndarray) -> np.ndarray:
    """Densify rows that all have the same number of non-empty bins."""
    first_attempts = _first_probe_attempts(min_hashes.shape[1])
    best_donors, *other_donors = (
        np.nonzero(min_hashes != _EMPTY_BIN)[1].reshape(len(min_hashes), -1).T
    )
    earliest_attempts = first_attempts[best_donors]
    best_donors = best_donors[:, None]
    for donors in other_donors:
        best_donors = np.where(
            first_attempts[donors] < earliest_attempts, donors[:, None], best_donors
        )
        earliest_attempts = np.minimum(first_attempts[donors], earliest_attempts)
    return np.take_along_axis(
        min_hashes, np.broadcast_to(best_donors, min_hashes.shape), axis=1
    )
