"""A smoothed unigram model over all words in a corpus, used as the baseline for other scores."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.frames import LookupTable, row_key, unique_column_name
from tripflow.llm.texts import (
    WIDE_SLICE_BYTES,
    to_list_array,
    apply_text_kernel,
    bounds_to_segment_ids,
    to_struct_array,
    iter_slices,
    split_words,
    sanitize_text,
)
from tripflow.workspace import materialize


@dataclass(frozen=True)
class WordCounts:
    """Word counts keyed by 64-bit hash. Each text also contributes one EOS token.

    A bounded set of ``frequent`` words is shipped to each task. These cover most of any text, so
    only the remaining rare words are joined against the full ``table``.
    """

    table: LookupTable
    frequent: np.ndarray
    frequent_counts: np.ndarray
    texts: int
    tokens: int
    distinct: int

    def score(self, docs: DataFrame, smoothing: float = 0.1) -> DataFrame:
        """Replace ``text`` with ``n_tokens``, ``n_known`` and ``base_score``, the text's log10 probability.

        Applies additive ``smoothing`` to every count, including one extra entry for out-of-vocabulary words.
        A null or empty text is scored as just the EOS token. All rows are preserved, regardless of id.
        """
        key_name, frequent_name, rare_name = (
            unique_column_name(docs, base_name) for base_name in ("row", "head", "tail")
        )
        return_type = "words long, known long, logs double, rare array<long>"
        frequent_sums = apply_text_kernel(
            _FrequentWordScorer(self.frequent, self.frequent_counts, smoothing),
            return_type,
        )
        sums_df = materialize(
            docs.withColumns({key_name: row_key(), frequent_name: frequent_sums}).drop(
                "text"
            ),
            "frequent-word-sums",
        )

        rare_words_df = (
            sums_df.select(key_name, F.col(frequent_name)["rare"].alias("words"))
            .distinct()
            .withColumn("words", F.explode("words"))
        )
        rare_sums = F.struct(
            F.count("*").alias("known"),
            F.sum(F.log10(F.col("count") + smoothing)).alias("logs"),
        )
        rare_sums_df = (
            self.table.attach(rare_words_df, F.col("words"), "inner", F.col(key_name))
            .groupBy(key_name)
            .agg(rare_sums.alias(rare_name))
        )
        sums_df = LookupTable(rare_sums_df, "rare-word-sums").attach(
            sums_df, F.col(key_name)
        )

        num_known, log_count_sum = (
            F.col(frequent_name)[field] + F.zeroifnull(F.col(rare_name)[field])
            for field in ("known", "logs")
        )
        num_words = F.col(frequent_name)["words"]
        log_count_sum += (num_words - num_known) * math.log10(smoothing) + math.log10(
            self.texts + smoothing
        )
        score_columns = {
            "n_tokens": num_words + 1,
            "n_known": num_known + int(self.texts > 0),
            "base_score": log_count_sum
            - (num_words + 1)
            * math.log10(self.tokens + smoothing * (self.distinct + 1)),
        }
        return sums_df.withColumns(score_columns).drop(
            key_name, frequent_name, rare_name
        )


def count_words(docs: DataFrame, max_frequent: int = 1 << 20) -> WordCounts:
    """Count words in all rows, including duplicates, splitting on whitespace and lowercasing ASCII letters.

    ``max_frequent`` caps the number of words shipped to each task. It affects join size but not results.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in map(split_words, iter_slices(batch["text"], WIDE_SLICE_BYTES)):
                yield pa.record_batch(
                    {
                        "word": words.hashes().view(np.int64),
                        "count": np.bincount(words.codes),
                    }
                )

    partial_counts_df = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_batches, "word long, count long"
    )
    counts = LookupTable(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count")),
        "word-counts",
    )
    log2_bucket = F.length(F.bin("count"))
    histogram = sorted(
        counts.table.groupBy(log2_bucket).agg(F.count("*"), F.sum("count")).collect(),
        reverse=True,
    )
    buckets, words_per_bucket, tokens_per_bucket = (
        np.array(histogram, np.int64).reshape(-1, 3).T
    )
    frequent_buckets = buckets[words_per_bucket.cumsum() <= max_frequent].tolist()
    frequent_words = (
        counts.table.filter(log2_bucket.isin(frequent_buckets))
        .toArrow()
        .sort_by("word")
    )
    num_texts = docs.count()
    return WordCounts(
        counts,
        frequent_words["word"].to_numpy(),
        frequent_words["count"].to_numpy(),
        num_texts,
        tokens=int(tokens_per_bucket.sum()) + num_texts,
        distinct=int(words_per_bucket.sum()) + (num_texts > 0),
    )


class _FrequentWordScorer:
    """Text kernel that sums the log counts of each text's frequent words and lists the hashes of its rare words."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, smoothing: float):
        self._words = words
        self._logs = np.append(np.log10(counts + smoothing), 0)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        hashes = words.hashes().view(np.int64)
        sort_order = np.argsort(hashes)
        left, right = (
            np.searchsorted(self._words, hashes[sort_order], side)
            for side in ("left", "right")
        )
        lookup_indices = np.empty_like(sort_order)
        lookup_indices[sort_order] = np.where(left < right, left, -1)
        rare_positions = np.flatnonzero((lookup_indices < 0)[words.codes])
        rare_bounds = np.searchsorted(rare_positions, words.bounds)
        return to_struct_array(
            words=np.diff(words.bounds),
            known=np.diff(words.bounds) - np.diff(rare_bounds),
            logs=np.bincount(
                bounds_to_segment_ids(words.bounds),
                self._logs[lookup_indices][words.codes],
                len(texts),
            ).astype(np.float64),
            rare=to_list_array(rare_bounds, hashes[words.codes[rare_positions]]),
        )
