"""A causal self-attention language model over subword ids, with distributed training and scoring.

A softmax over the full vocabulary would cost a thousand times as much as the rest of the model, so it
uses a class-based softmax (Goodman, 2001): attention predicts the next subword's class, and the class
probability is split among its subwords in proportion to their corpus counts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.attention import Adam, AttentionLayer
from tripflow.llm.frames import expand_struct
from tripflow.llm.subwords import BytePairs
from tripflow.llm.texts import (
    WIDE_SLICE_BYTES,
    apply_text_kernel,
    pack_binary_array,
    concat_ranges,
    to_struct_array,
    iter_slices,
    split_words,
    unpack_binary_array,
)

_WINDOWS_PER_BATCH = 64
# Per-task parameters diverge quickly early in training, so the first phases use the smallest fractions of the data.
_PHASE_BOUNDS = (0, 1 / 256, 1 / 32, 1 / 4, 1)
_INITIAL_LEARNING_RATE = 0.02
_TOKENS_PER_TASK = 1 << 21
_PSEUDO_COUNT = 0.1


def with_subwords(docs: DataFrame, vocabulary: BytePairs) -> DataFrame:
    """Replace ``text`` with ``subwords``: its packed token ids followed by an end-of-sequence (EOS) id.

    Text is split on whitespace and ASCII letters are lowercased. Null or empty text encodes to the EOS id alone.
    Persist the result, since training reads it once per phase.
    """

    def encode(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        prefixed_words = pc.binary_replace_slice(words.vocabulary, 0, 0, " ")
        bounds, ids = vocabulary.encode_words(words.bounds, words.codes, prefixed_words)
        ids = ids.astype(_token_id_dtype(vocabulary.size))
        return pack_binary_array(
            bounds + np.arange(len(bounds)), np.insert(ids, bounds[1:], vocabulary.size)
        )

    return docs.withColumn(
        "subwords", apply_text_kernel(encode, "binary", slice_bytes=WIDE_SLICE_BYTES)
    ).drop("text")


@dataclass(frozen=True)
class LanguageModel:
    """An attention language model with a class-based softmax.

    ``symbols``, ``classes`` and ``log_shares`` map each token id to its input symbol, output class and
    within-class log probability. The last id is EOS.
    """

    layer: AttentionLayer
    parameters: np.ndarray
    symbols: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray

    def score(self, encoded_df: DataFrame, overlap: int = 4) -> DataFrame:
        """Replace ``subwords`` with ``n_subwords`` and ``score`` (log10 probability), both including EOS.

        Each window repeats the last ``overlap`` tokens of the previous one as context only, so every token
        is scored once. Context never crosses documents. Identical texts get identical scores, and no
        shuffle is needed.
        """
        if not 0 <= overlap < self.layer.context:
            raise ValueError(
                f"the overlap must be less than the context of {self.layer.context}"
            )

        def score_batch(subwords: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._scores(chunk, overlap) for chunk in iter_slices(subwords)]
            )

        score_struct = F.arrow_udf(
            score_batch, "n_subwords long, score double"
        ).asNondeterministic()("subwords")
        return expand_struct(encoded_df, score_struct).drop("subwords")

    def trained_on(
        self, encoded_df: DataFrame, learning_rate: float
    ) -> "LanguageModel":
        """Run one training phase: train on each partition, then average the parameters weighted by token count."""

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            optimizer = Adam(self.parameters, learning_rate)
            num_tokens = 0
            weights = self.layer.split(optimizer.parameters)
            for chunk in (
                chunk for batch in batches for chunk in iter_slices(batch["subwords"])
            ):
                for _, ids, target_mask in self._batches(
                    chunk, overlap=0, shuffled=True
                ):
                    windows = self.symbols[ids[:, :-1]]
                    targets = self.classes[ids[:, 1:]]
                    optimizer.step(
                        self.layer.gradient(weights, windows, targets, target_mask)
                    )
                    num_tokens += target_mask.sum()
            if num_tokens:
                param_indices = np.arange(len(self.parameters))
                token_counts = np.full_like(param_indices, num_tokens)
                yield pa.record_batch(
                    {
                        "place": param_indices,
                        "value": optimizer.parameters,
                        "tokens": token_counts,
                    }
                )

        task_params_df = encoded_df.select("subwords").mapInArrow(
            train_partition, "place long, value float, tokens long"
        )
        weighted_mean = F.expr(
            "float(sum(double(value) * tokens) / sum(tokens)) as mean"
        )
        means = task_params_df.groupBy("place").agg(weighted_mean).toArrow()
        return (
            replace(self, parameters=means.sort_by("place")["mean"].to_numpy())
            if len(means)
            else self
        )

    def _scores(self, subwords: pa.Array, overlap: int) -> pa.Array:
        weights = self.layer.split(self.parameters)
        token_counts = np.zeros(len(subwords), np.int64)
        log_probs = np.zeros(len(subwords))
        for doc_indices, ids, target_mask in self._batches(subwords, overlap):
            class_log_probs = self.layer.log_probabilities(
                weights, self.symbols[ids[:, :-1]], self.classes[ids[:, 1:]]
            )
            np.add.at(
                log_probs,
                doc_indices,
                ((class_log_probs + self.log_shares[ids[:, 1:]]) * target_mask).sum(
                    axis=1
                ),
            )
            np.add.at(token_counts, doc_indices, target_mask.sum(axis=1))
        return to_struct_array(n_subwords=token_counts, score=log_probs / math.log(10))

    def _batches(
        self, subwords: pa.Array, overlap: int, shuffled: bool = False
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of context windows as (document indices, token ids, target mask).

        Each window's ids start with the preceding token. The mask excludes overlap and positions past the document's end.
        """
        eos_id = len(self.classes) - 1
        context = self.layer.context
        bounds, ids = unpack_binary_array(subwords, _token_id_dtype(eos_id))
        # The previous document's EOS token also serves as the start token.
        stream = np.concatenate([[eos_id], ids, np.full(context, eos_id)])
        doc_lengths = np.diff(bounds)
        window_counts = np.maximum(-((overlap - doc_lengths) // (context - overlap)), 1)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), window_counts)
        starts = concat_ranges(np.zeros_like(window_counts), window_counts) * (
            context - overlap
        )
        order = (
            np.random.default_rng(0).permutation(len(doc_indices))
            if shuffled
            else np.arange(len(doc_indices))
        )
        doc_indices = doc_indices[order]
        starts = starts[order]
        positions = np.arange(context)
        windows = np.lib.stride_tricks.sliding_window_view(stream, context + 1)[
            bounds[doc_indices] + starts
        ]
        target_mask = (positions >= np.minimum(starts, 1)[:, None] * overlap) & (
            positions < (doc_lengths[doc_indices] - starts)[:, None]
        )
        for batch_start in range(0, len(doc_indices), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            yield doc_indices[batch], windows[batch], target_mask[batch]


def train_language_model(
    encoded_df: DataFrame,
    vocabulary: BytePairs,
    layer: AttentionLayer = AttentionLayer(),
    epochs: int = 1,
) -> LanguageModel:
    """Train for ``epochs`` epochs on every token in the output of ``with_subwords``, including duplicate rows.

    Rows are split by a hash of ``doc_id``, which may be null, into phases with decaying learning rates.
    Partitioning has a slight effect on the result. Empty input yields a nearly uniform model.
    """
    counts = _count_subwords(encoded_df, vocabulary.size)
    model = _init_model(
        layer, counts + _PSEUDO_COUNT, np.append(vocabulary.begins_word, True)
    )
    hash_fraction = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 16)) / (1 << 16)
    for _ in range(epochs):
        for phase, (low, high) in enumerate(pairwise(_PHASE_BOUNDS)):
            num_partitions = 1 + int(counts.sum() * (high - low)) // _TOKENS_PER_TASK
            phase_df = encoded_df.filter(
                (hash_fraction >= low) & (hash_fraction < high)
            ).coalesce(num_partitions)
            model = model.trained_on(phase_df, _INITIAL_LEARNING_RATE / 2**phase)
    return model


def _token_id_dtype(eos_id: int) -> str:
    return "<u2" if eos_id < 1 << 16 else "<u4"


def _count_subwords(encoded_df: DataFrame, eos_id: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_counts = np.zeros(eos_id + 1, np.int64)
        for chunk in (
            chunk for batch in batches for chunk in iter_slices(batch["subwords"])
        ):
            token_counts += np.bincount(
                unpack_binary_array(chunk, _token_id_dtype(eos_id))[1],
                minlength=eos_id + 1,
            )
        yield pa.record_batch(
            {
                "id": np.flatnonzero(token_counts),
                "count": token_counts[token_counts > 0],
            }
        )

    partial_counts_df = encoded_df.select("subwords").mapInArrow(
        count_partition, "id long, count long"
    )
    ids, sums = partial_counts_df.groupBy("id").sum("count").toArrow().columns
    counts = np.zeros(eos_id + 1)
    counts[ids.to_numpy()] = sums.to_numpy()
    return counts


def _init_model(
    layer: AttentionLayer, counts: np.ndarray, begins_word: np.ndarray
) -> LanguageModel:
    """Build an untrained model, assigning each subword an output class and an input symbol.

    Word-initial and continuation subwords each get half of the classes. Within each half, subwords are
    sorted by frequency and binned into classes with roughly equal total counts. The most frequent
    subwords get their own input symbols, and the rest use their class id.
    """
    by_frequency = np.argsort(-counts, kind="stable")
    classes = np.zeros(len(counts), np.intp)
    for is_word_start, class_ids in zip(
        (False, True), np.array_split(np.arange(layer.outputs), 2)
    ):
        remaining_ids = by_frequency[begins_word[by_frequency] == is_word_start]
        for class_id in class_ids:
            classes[remaining_ids] = class_id
            target_count = counts[remaining_ids].sum() / (class_ids[-1] + 1 - class_id)
            remaining_ids = remaining_ids[
                np.searchsorted(counts[remaining_ids].cumsum(), target_count) + 1 :
            ]

    symbols = classes.copy()
    frequent_ids = by_frequency[: layer.inputs - layer.outputs]
    symbols[frequent_ids] = layer.outputs + np.arange(len(frequent_ids))
    class_totals = np.bincount(classes, counts, layer.outputs)
    parameters = layer.initial(class_totals / class_totals.sum())
    return LanguageModel(
        layer, parameters, symbols, classes, np.log(counts / class_totals[classes])
    )
