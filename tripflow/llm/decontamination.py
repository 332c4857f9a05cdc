"""Find benchmark passages in documents using Wu-Manber search (Wu and Manber, 1994) over word ids."""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.frames import LookupTable, row_key, unique_column_name, expand_struct
from tripflow.llm.texts import (
    sizes_to_bounds,
    to_list_array,
    mix64,
    apply_text_kernel,
    concat_ranges,
    to_struct_array,
    split_words,
    sanitize_text,
)
from tripflow.workspace import materialize

# Words are split on every non-alphanumeric ASCII character.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_MATCH_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"
_BLOCK_WORDS = 2
_LANE_WORDS = 128


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    pass_bytes: int = 4 << 20,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Every
    n-gram of ``ngram_size`` words in an item is a search pattern; a shorter item must match in full.
    Adds ``n_words``, ``hit_words`` (positions of the words covered by any match),
    ``item_ids`` (as sorted strings) and ``contaminated``.

    The benchmark's size is computed first, and the corpus is scanned once per ``pass_bytes`` of it to
    bound the size of the search tables. A single pass doesn't shuffle the corpus.

    Null and empty texts have no words in either input. Items that share an id count as one item; an item
    with a null id still matches but is omitted from ``item_ids``. Every row of ``docs`` is kept,
    regardless of id.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    benchmark_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_passes = max(1, math.ceil((benchmark_bytes or 0) / pass_bytes))

    def build_match_column(pass_index: int) -> Column:
        shard = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_passes)) == pass_index
        )
        return apply_text_kernel(
            _BenchmarkIndex(shard.toArrow(), ngram_size).search, _MATCH_SCHEMA
        )

    annotated_docs = expand_struct(docs, build_match_column(0))
    if num_passes > 1:
        annotated_docs = _merge_additional_hits(
            annotated_docs,
            [
                _materialize_hits(docs, build_match_column(i))
                for i in range(1, num_passes)
            ],
        )
    return annotated_docs.withColumn("contaminated", F.size("hit_words") > 0)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``find_benchmark_passages`` finds no match."""
    wrapped_docs = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return (
        find_benchmark_passages(wrapped_docs, benchmark, ngram_size)
        .filter("not contaminated")
        .select("row.*")
    )


def _materialize_hits(docs: DataFrame, match_column: Column) -> DataFrame:
    matches = docs.select(row_key().alias("key"), match_column.alias("found"))
    return materialize(matches.filter("size(found.hit_words) > 0"), "benchmark-hits")


def _merge_additional_hits(
    annotated_docs: DataFrame, hits_per_pass: list[DataFrame]
) -> DataFrame:
    extra_hits_col = unique_column_name(annotated_docs, "more")
    hits = (
        reduce(DataFrame.union, hits_per_pass)
        .groupBy("key")
        .agg(F.collect_set("found").alias(extra_hits_col))
    )
    merged_columns = {
        name: F.coalesce(
            F.sort_array(F.array_union(name, F.flatten(F.col(extra_hits_col)[name]))),
            name,
        )
        for name in ("hit_words", "item_ids")
    }
    return (
        LookupTable(hits, "benchmark-hits")
        .attach(annotated_docs, row_key())
        .withColumns(merged_columns)
        .drop(extra_hits_col)
    )


class WuManber:
    """Wu-Manber search tables for distinct, equal-length patterns, given as rows of a matrix of word ids."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(_BLOCK_WORDS, self.length)
        self._bits = max(16, (4 * len(patterns)).bit_length())
        # Shift table: how far the search can advance after seeing a block without skipping a match.
        self._shift = np.full(
            1 << self._bits,
            self.length - self._block + 1,
            np.min_scalar_type(self.length),
        )
        for end in range(self._block, self.length + 1):
            self._shift[
                _hash_rows(patterns[:, end - self._block : end], self._bits)
            ] = (self.length - end)
        keys = self._bucket_keys(patterns)
        self._by_bucket = np.argsort(keys)
        self._keys = keys[self._by_bucket]

    def find(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match in ``word_ids``."""
        starts = self.stops(word_ids) - self.length
        candidates = _gather_windows(word_ids, starts, self.length)
        keys = self._bucket_keys(candidates)
        bucket_starts = np.searchsorted(self._keys, keys)
        sizes = np.searchsorted(self._keys, keys, "right") - bucket_starts
        candidate_ids = np.repeat(np.arange(len(starts)), sizes)
        pattern_ids = self._by_bucket[concat_ranges(bucket_starts, sizes)]
        is_match = (candidates[candidate_ids] == self.patterns[pattern_ids]).all(axis=1)
        return starts[candidate_ids[is_match]], pattern_ids[is_match]

    def stops(self, word_ids: np.ndarray) -> np.ndarray:
        """Return candidate match end offsets (zero shift). The scan is vectorized, with one cursor per input chunk."""
        ends = np.arange(self.length, len(word_ids) + 1, _LANE_WORDS)
        limits = np.minimum(ends + _LANE_WORDS, len(word_ids) + 1)
        candidate_ends = [ends[:0]]
        while len(ends):
            shifts = self._shift[
                _hash_rows(
                    _gather_windows(word_ids, ends - self._block, self._block),
                    self._bits,
                )
            ]
            candidate_ends.append(ends[shifts == 0])
            ends = ends + np.maximum(shifts, 1)
            ends, limits = ends[ends < limits], limits[ends < limits]
        return np.concatenate(candidate_ends)

    def _bucket_keys(self, windows: np.ndarray) -> np.ndarray:
        """Return sort keys that bucket by the last block's hash and order by prefix hash within a bucket."""
        suffix = windows[:, -self._block :]
        prefix = windows[:, : -self._block]
        return _hash_rows(suffix, self._bits) << 32 | _hash_rows(prefix, 32)


class _WindowIndex:
    """Inverted index from benchmark n-grams of one length to the items that contain them."""

    def __init__(self, windows: np.ndarray, item_indices: np.ndarray):
        patterns, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
        self._tables = WuManber(patterns)
        self._items = item_indices[np.argsort(pattern_ids.ravel())]
        self._item_bounds = sizes_to_bounds(np.bincount(pattern_ids.ravel()))

    def find(
        self, word_ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the matched word positions and the matching (text, item) pairs, packed as ``text << 32 | item``."""
        starts, pattern_ids = self._tables.find(word_ids)
        text_indices = np.searchsorted(bounds, starts, "right") - 1
        in_bounds = starts + self._tables.length <= bounds[text_indices + 1]
        text_indices, pattern_ids = np.divmod(
            np.unique(text_indices[in_bounds] << 32 | pattern_ids[in_bounds]), 1 << 32
        )
        item_starts = self._item_bounds[pattern_ids]
        item_counts = self._item_bounds[pattern_ids + 1] - item_starts
        hit_offsets = starts[in_bounds, None] + np.arange(self._tables.length)
        return (
            hit_offsets,
            np.repeat(text_indices, item_counts) << 32
            | self._items[concat_ranges(item_starts, item_counts)],
        )


class _BenchmarkIndex:
    """Holds one index per pattern length, so a one-word item doesn't limit the shifts for longer patterns."""

    def __init__(self, items: pa.Table, ngram_size: int):
        item_ids = items["item_id"].combine_chunks()
        words = split_words(items["text"].combine_chunks(), _SEPARATORS)
        self._names = pc.unique(item_ids).sort().cast(pa.string())
        self._vocabulary = words.vocabulary
        item_indices = pc.index_in(item_ids, self._names).to_numpy()
        word_counts = np.diff(words.bounds)
        self._lengths = []
        for length in np.unique(np.minimum(word_counts[word_counts > 0], ngram_size)):
            length_mask = np.minimum(word_counts, ngram_size) == length
            window_counts = word_counts[length_mask] - length + 1
            windows = _gather_windows(
                words.codes,
                concat_ranges(words.bounds[:-1][length_mask], window_counts),
                length,
            )
            self._lengths.append(
                _WindowIndex(
                    windows, np.repeat(item_indices[length_mask], window_counts)
                )
            )

    def search(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, _SEPARATORS)
        word_ids = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        is_hit = np.zeros(len(word_ids), bool)
        text_item_pairs = np.empty(0, np.int64)
        for window_index in self._lengths:
            hit_offsets, items = window_index.find(word_ids, words.bounds)
            is_hit[hit_offsets] = True
            text_item_pairs = np.union1d(text_item_pairs, items)

        hit_offsets = np.flatnonzero(is_hit)
        hit_bounds = np.searchsorted(hit_offsets, words.bounds)
        positions = hit_offsets - np.repeat(words.bounds[:-1], np.diff(hit_bounds))
        text_indices, items = np.divmod(text_item_pairs, 1 << 32)
        has_id = items < len(self._names) - self._names.null_count
        return to_struct_array(
            n_words=np.diff(words.bounds),
            hit_words=to_list_array(hit_bounds, positions.astype(np.int32)),
            item_ids=to_list_array(
                np.searchsorted(text_indices[has_id], np.arange(len(texts) + 1)),
                self._names.take(items[has_id]),
            ),
        )


def _gather_windows(
    word_ids: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    return word_ids[starts[:, None] + np.arange(length)]


def _hash_rows(rows: np.ndarray, bits: int) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes = mix64(hashes + column.astype(np.uint64))
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)
