"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as a normalised TF-IDF vector of the character 1-, 2- and 3-grams of its words,
hashed into a fixed number of features. Multiple centroids cover a language's different scripts or registers.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.frames import expand_struct
from tripflow.llm.texts import (
    sizes_to_bounds,
    mix64,
    apply_text_kernel,
    bounds_to_segment_ids,
    pack_binary_array,
    to_struct_array,
    iter_slices,
    unpack_binary_array,
    sanitize_text,
)

UNDETERMINED = "und"
MAX_CENTROIDS = 1024

_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_NGRAM_MULTIPLIERS = mix64(np.arange(3)).astype(np.uint32) | 1
_SLICE_BYTES = 1 << 18
_NUM_LENGTH_BUCKETS = 33
# Smaller clusters are more likely to be noise or mislabelled rows than a variant of the language.
_MIN_CLUSTER_FRACTION = 0.1
_CONVERGENCE_TOLERANCE = 1e-5


class _Vectors(NamedTuple):
    """CSR sparse matrix: row ``i`` is the slice ``bounds[i]:bounds[i + 1]`` of ``features`` and ``weights``."""

    bounds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def tf_idf(self, idf: np.ndarray) -> "_Vectors":
        weights = self.weights * idf[self.features]
        row_ids = bounds_to_segment_ids(self.bounds)
        norms = np.sqrt(np.bincount(row_ids, weights * weights)).astype(np.float32)
        return self._replace(weights=weights / norms[row_ids])

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        row_ranges = pairwise(self.bounds.tolist())
        return np.array(
            [
                self.weights[a:b] @ centroids.take(self.features[a:b], axis=0)
                for a, b in row_ranges
            ]
        )


@dataclass(frozen=True)
class LanguageCentroids:
    """A trained nearest-centroid language classifier.

    Each entry of ``languages`` has a unit-norm column in ``centroids`` and a row in ``usual_cosines``,
    which holds its baseline cosine similarity for each length bucket.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    usual_cosines: np.ndarray

    def identify(self, docs: DataFrame, tolerance: float = 0.4) -> DataFrame:
        """Add ``lang_pred``, ``score`` (cosine similarity to the nearest centroid), ``n_letters`` and ``rejected``.

        A text is rejected as an outlier if its score is below ``tolerance`` times the baseline for its
        language and length, but ``lang_pred`` still holds the nearest language. Null texts and texts without
        letters are labelled ``und``, score 0 and are rejected. Ties go to the language that sorts first.
        Results depend only on the text, so duplicate rows get identical results. No shuffle is needed.
        """

        def classify(texts: pa.Array) -> pa.Array:
            ngram_counts, n_letters = _count_ngrams(texts)
            cosines = ngram_counts.tf_idf(self.idf).cosines(self.centroids)
            nearest = cosines.argmax(axis=1)
            scores = cosines.max(axis=1).clip(0, 1).astype(np.float64)
            return to_struct_array(
                lang_pred=pa.array(
                    np.where(
                        n_letters > 0, np.array(self.languages)[nearest], UNDETERMINED
                    )
                ),
                score=scores,
                n_letters=n_letters,
                rejected=(n_letters == 0)
                | (
                    scores
                    < tolerance * self.usual_cosines[nearest, np.frexp(n_letters)[1]]
                ),
            )

        schema = "lang_pred string, score double, n_letters long, rejected boolean"
        return expand_struct(
            docs, apply_text_kernel(classify, schema, slice_bytes=_SLICE_BYTES)
        )


def train_language_centroids(
    docs: DataFrame, num_clusters: int = 4, sample_size: int = 2000
) -> LanguageCentroids:
    """Train a classifier on ``text`` and ``lang``, ignoring rows without a label or without letters.

    Document frequencies and baseline similarities use all labelled rows, including duplicates. Up to
    ``num_clusters`` centroids per language are fitted on a hash-based sample of at most ``sample_size`` rows.
    With no training data, the model predicts ``und`` for every text and rejects only those without letters.
    """
    labelled_df = docs.select("doc_id", F.col("lang").cast("string"), "text").filter(
        "lang is not null"
    )
    lang_counts = dict(
        labelled_df.groupBy("lang").count().limit(MAX_CENTROIDS + 1).collect()
    )
    if len(lang_counts) * num_clusters > MAX_CENTROIDS:
        raise ValueError(
            f"{num_clusters} clusters for each label make more than {MAX_CENTROIDS} centroids"
        )
    idf = _inverse_document_frequencies(labelled_df)
    centroid_rows = _fit_centroids(
        _sample_vectors(labelled_df, lang_counts, idf, sample_size), num_clusters
    )
    if not centroid_rows:
        return LanguageCentroids(
            idf,
            [UNDETERMINED],
            np.zeros((_NUM_FEATURES, 1)),
            np.zeros((1, _NUM_LENGTH_BUCKETS)),
        )
    centroids = np.column_stack(
        [np.frombuffer(row.centroid, np.float32) for row in centroid_rows]
    )
    model = LanguageCentroids(
        idf,
        [row.lang for row in centroid_rows],
        centroids,
        np.zeros((len(centroid_rows), _NUM_LENGTH_BUCKETS)),
    )
    return replace(model, usual_cosines=_compute_baseline_cosines(model, labelled_df))


def _count_ngrams(texts: pa.Array) -> tuple[_Vectors, np.ndarray]:
    """Return each text's hashed n-gram counts and letter count. Non-letter characters are word separators."""
    strings = texts.to_pylist()
    code_points = np.frombuffer(
        " ".join(["", *strings, ""]).encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    char_map = np.zeros(code_points.max() + 1, np.uint32)
    for code_point in np.flatnonzero(np.bincount(code_points)):
        char_map[code_point] = ord(
            chr(code_point).lower()[0] if chr(code_point).isalpha() else " "
        )
    chars = char_map[code_points]

    is_letter = chars[1:-1] != ord(" ")
    starts = sizes_to_bounds([len(string) + 1 for string in strings])[:-1]
    n_letters = np.add.reduceat(np.append(is_letter, False), starts, dtype=np.int64)
    row_prefixes = np.repeat(
        np.arange(len(strings), dtype=np.uint32) << _FEATURE_BITS, n_letters
    )
    keys, ngram_hashes = [], np.uint32(0)
    # Build hashes incrementally: each letter (unigram), plus the previous character (bigram), plus the next (trigram).
    for added_chars, multiplier in zip(
        (chars[1:-1], chars[:-2], chars[2:]), _NGRAM_MULTIPLIERS
    ):
        ngram_hashes = (ngram_hashes + added_chars[is_letter]) * multiplier
        keys.append(row_prefixes | ngram_hashes >> (32 - _FEATURE_BITS))

    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    counts = np.diff(run_starts, append=len(keys)).astype(np.float32)
    keys = keys[run_starts]
    bounds = np.searchsorted(
        keys, np.arange(len(strings) + 1, dtype=np.uint32) << _FEATURE_BITS
    )
    return (
        _Vectors(bounds, (keys & _NUM_FEATURES - 1).astype(np.intp), counts),
        n_letters,
    )


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each feature.

    Each task emits one partial count per feature. An extra slot after the last feature holds the document count.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(_NUM_FEATURES + 1, np.int64)
        for batch in batches:
            for counts, n_letters in map(
                _count_ngrams, iter_slices(batch["text"], _SLICE_BYTES)
            ):
                doc_counts += np.append(
                    np.bincount(counts.features, minlength=_NUM_FEATURES),
                    np.count_nonzero(n_letters),
                )
        yield pa.record_batch(
            {
                "feature": np.flatnonzero(doc_counts),
                "documents": doc_counts[doc_counts > 0],
            }
        )

    partial_counts_df = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, "feature long, documents long"
    )
    features, sums = (
        partial_counts_df.groupBy("feature").sum("documents").toArrow().columns
    )
    frequencies = np.zeros(_NUM_FEATURES + 1)
    frequencies[features.to_numpy()] = sums.to_numpy()
    return (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )


def _sample_vectors(
    labelled_df: DataFrame,
    lang_counts: dict[str, int],
    idf: np.ndarray,
    sample_size: int,
) -> DataFrame:
    """Return TF-IDF vectors for up to ``sample_size`` rows per language, selected by lowest hash.

    Rows are prefiltered so that only about twice that many are shuffled.
    """

    def vectorize(texts: pa.Array) -> pa.Array:
        bounds, features, weights = _count_ngrams(texts)[0].tf_idf(idf)
        return to_struct_array(
            features=pack_binary_array(bounds, features.astype(np.int32)),
            weights=pack_binary_array(bounds, weights),
        )

    fractions = F.create_map(
        *(
            F.lit(item)
            for lang, count in lang_counts.items()
            for item in (lang, 2 * sample_size / count)
        )
    )
    sampled_df = labelled_df.withColumn(
        "draw", F.xxhash64("doc_id", "text") / 2.0**64 + 0.5
    )
    sampled_df = sampled_df.filter(
        F.col("draw") <= fractions.cast("map<string, double>")[F.col("lang")]
    )
    vectors_df = expand_struct(
        sampled_df,
        apply_text_kernel(
            vectorize, "features binary, weights binary", slice_bytes=_SLICE_BYTES
        ),
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked_df = vectors_df.filter("length(features) > 0").select(
        "lang", "features", "weights", rank.alias("place")
    )
    return ranked_df.filter(F.col("place") <= sample_size)


def _fit_centroids(sample_df: DataFrame, num_clusters: int) -> list:
    def fit_language(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        bounds, features = unpack_binary_array(
            rows["features"].combine_chunks(), "int32"
        )
        _, weights = unpack_binary_array(rows["weights"].combine_chunks(), "float32")
        centroids = [
            column.tobytes()
            for column in _spherical_k_means(
                _Vectors(bounds, features, weights), num_clusters
            ).T
        ]
        return pa.table(
            {"lang": pa.repeat(rows["lang"][0], len(centroids)), "centroid": centroids}
        )

    return sorted(
        sample_df.groupBy("lang")
        .applyInArrow(fit_language, "lang string, centroid binary")
        .collect()
    )


def _spherical_k_means(vectors: _Vectors, num_clusters: int) -> np.ndarray:
    """Run spherical k-means until the mean cosine similarity converges, dropping undersized clusters.

    Centroids are initialised from the first rows, which are a random sample.
    """
    row_ids = bounds_to_segment_ids(vectors.bounds)
    num_rows = len(vectors.bounds) - 1
    assignments = np.minimum(np.arange(num_rows), num_clusters)
    active_clusters = np.arange(min(num_rows, num_clusters))
    best_score = 0
    while True:
        flat_indices = vectors.features * (num_clusters + 1) + assignments[row_ids]
        sums = np.bincount(
            flat_indices, vectors.weights, _NUM_FEATURES * (num_clusters + 1)
        )
        sums = sums.reshape(_NUM_FEATURES, -1)[:, active_clusters]
        centroids = np.ascontiguousarray(
            sums / np.linalg.norm(sums, axis=0), np.float32
        )
        cosines = vectors.cosines(centroids)
        assignments = cosines.argmax(axis=1)
        score = cosines.max(axis=1).mean()
        cluster_sizes = np.bincount(assignments)
        large_clusters = np.flatnonzero(
            cluster_sizes >= min(_MIN_CLUSTER_FRACTION * num_rows, cluster_sizes.max())
        )
        if (
            len(large_clusters) == len(active_clusters)
            and score < best_score + _CONVERGENCE_TOLERANCE
        ):
            return centroids
        active_clusters, best_score = large_clusters, (
            score if len(large_clusters) == len(active_clusters) else 0
        )


def _compute_baseline_cosines(
    model: LanguageCentroids, labelled_df: DataFrame
) -> np.ndarray:
    """Compute the mean score of correctly classified texts per language and length bucket.

    A text's bucket is the bit length of its letter count. Longer texts are closer to their centroid, so
    empty buckets are forward-filled. Buckets below the first non-empty one are extrapolated assuming
    the worst case, in which the mean scales with the square root of the length.
    """
    correct_df = model.identify(labelled_df).filter("lang = lang_pred")
    means_df = correct_df.groupBy("lang", F.length(F.bin("n_letters"))).avg("score")
    baselines = np.zeros_like(model.usual_cosines)
    languages = np.array(model.languages)
    for lang, bucket, mean in sorted(means_df.collect()):
        lang_mask = languages == lang
        if not baselines[lang_mask].any():
            baselines[lang_mask, :bucket] = mean * 2.0 ** (np.arange(-bucket, 0) / 2)
        baselines[lang_mask, bucket:] = mean
    return baselines
