"""Min-max hashing (Ji et al., 2013) of shingle sets, with exact Jaccard verification of candidate pairs."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tripflow.llm.components import compute_components_in_memory
from tripflow.llm.texts import (
    sizes_to_bounds,
    to_list_array,
    mix64,
    bounds_to_segment_ids,
    pack_binary_array,
    to_struct_array,
    shingle_hashes,
)

SKETCH_SCHEMA = "n_shingles long, digest binary, buckets array<long>"

_Counts = TypeVar("_Counts", np.ndarray, Column)
_SHINGLES_PER_PRODUCT = 2048


@dataclass(frozen=True)
class MinMaxHash:
    """Similarity settings and locality-sensitive hashing (LSH) for near-duplicate detection.

    Texts are similar if their sets of shingles (``shingle_words`` consecutive words) have a Jaccard
    similarity of at least ``threshold``. The number of bands, each of ``band_rows`` values, is chosen so
    that a pair exactly at the threshold shares no band with probability below ``miss_rate``. This
    false negative rate drops steeply above the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 7
    miss_rate: float = 1e-4

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.miss_rate < 1
            and min(self.shingle_words, self.band_rows) > 0
        ):
            raise ValueError(
                "threshold and miss_rate must lie between 0 and 1, and the sizes be positive"
            )

    @property
    def permutations(self) -> int:
        """Number of permutations: half the signature length, since each yields a minimum and a maximum."""
        num_bands = math.log(self.miss_rate) / math.log1p(
            -(self.threshold**self.band_rows)
        )
        return math.ceil(num_bands / 2) * self.band_rows

    def reaches_threshold(self, numerator: _Counts, denominator: _Counts) -> _Counts:
        """Return whether ``numerator / denominator >= threshold``, using integer arithmetic so exact ties pass."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return numerator * ratio.denominator >= denominator * ratio.numerator

    def sets(self, texts: pa.Array) -> pa.Array:
        """Return each text's distinct shingles as a sorted list of 64-bit hashes."""
        bounds, hashes = shingle_hashes(texts, self.shingle_words)
        hashes = hashes.view(np.int64)
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[bounds] = True
        return to_list_array(sizes_to_bounds(is_first)[bounds], hashes[is_first[:-1]])

    def signatures(self, starts: np.ndarray, shingles: np.ndarray) -> np.ndarray:
        """Return one signature column per set: the minima of all permutations, followed by the maxima.

        This layout puts a permutation's minimum and maximum in different bands, so the values within
        a band stay independent even for very small sets.
        """
        num_perms = self.permutations
        multipliers, addends = (
            mix64(np.arange(2 * num_perms)).astype(np.uint32).reshape(2, num_perms)
        )
        values = shingles.astype(np.uint32)
        permuted = np.empty(len(shingles), np.uint32)
        signatures = np.empty((2, num_perms, len(starts)), np.uint32)
        for i in range(num_perms):
            np.multiply(values, multipliers[i] | 1, out=permuted)
            permuted += addends[i]
            signatures[:, i] = np.minimum.reduceat(
                permuted, starts
            ), np.maximum.reduceat(permuted, starts)
        return signatures.reshape(2 * num_perms, len(starts))

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each shingle set's size, 128-bit digest and LSH bucket per band as ``SKETCH_SCHEMA``.

        Empty sets have no buckets.
        """
        shingle_sets = self.sets(texts)
        bounds = shingle_sets.offsets.to_numpy()
        shingles = shingle_sets.values.to_numpy()
        sizes = np.diff(bounds).astype(np.int64)
        starts = bounds[:-1][sizes > 0]
        non_empty_bounds = sizes_to_bounds(sizes > 0)
        digest_inputs = (shingles, mix64(shingles).view(np.int64))
        digests = np.column_stack(
            [np.add.reduceat(hashes, starts) for hashes in digest_inputs]
        )
        signatures = self.signatures(starts, shingles)
        buckets = mix64(np.arange(len(signatures) // self.band_rows))[:, None]
        for row in range(self.band_rows):
            buckets = mix64(buckets + signatures[row :: self.band_rows])
        return to_struct_array(
            n_shingles=sizes,
            digest=pack_binary_array(non_empty_bounds * 2, digests.ravel()),
            buckets=to_list_array(
                non_empty_bounds * len(buckets), buckets.T.ravel().view(np.int64)
            ),
        )

    def joining_links(self, members: pa.Table) -> pa.Table:
        """Return edges between the ``component`` ids of rows with similar ``shingles``.

        The number of input rows must be bounded. Only shingles that occur in multiple components are
        considered, and rows with too few of them are pruned. Intersection sizes are computed as a matrix
        product. The returned edges form a forest.
        """
        shingle_sets, components = (
            members["shingles"].combine_chunks(),
            members["component"].to_numpy(),
        )
        sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
        rows = bounds_to_segment_ids(sizes_to_bounds(sizes))
        columns = shingle_sets.flatten().dictionary_encode().indices.to_numpy()
        component_by_shingle = np.empty(columns.max() + 1, np.int64)
        is_shared = np.zeros(columns.max() + 1, bool)
        component_by_shingle[columns] = components[rows]
        is_shared[columns[component_by_shingle[columns] != components[rows]]] = True
        rows = rows[is_shared[columns]]
        columns = columns[is_shared[columns]]

        is_candidate = self.reaches_threshold(
            np.bincount(rows, minlength=len(sizes)), sizes
        )
        sizes, components = sizes[is_candidate], components[is_candidate]
        _, columns = np.unique(columns[is_candidate[rows]], return_inverse=True)
        intersections = _count_intersections(
            sizes_to_bounds(is_candidate)[rows[is_candidate[rows]]], columns, len(sizes)
        )
        is_similar = self.reaches_threshold(
            intersections, sizes[:, None] + sizes - intersections
        ) & (components[:, None] < components)
        src, dst = compute_components_in_memory(
            *(components[indices] for indices in np.nonzero(is_similar))
        )
        return pa.table({"src": src[src != dst], "dst": dst[src != dst]})


def _count_intersections(
    rows: np.ndarray, columns: np.ndarray, num_rows: int
) -> np.ndarray:
    intersections = np.zeros((num_rows, num_rows), np.int64)
    chunk_ids, offsets = np.divmod(columns, _SHINGLES_PER_PRODUCT)
    for chunk_id in range(chunk_ids.max(initial=-1) + 1):
        in_chunk = chunk_ids == chunk_id
        incidence_matrix = np.zeros((num_rows, offsets[in_chunk].max() + 1), np.float32)
        incidence_matrix[rows[in_chunk], offsets[in_chunk]] = 1
        intersections += (incidence_matrix @ incidence_matrix.T).astype(np.int32)
    return intersections
