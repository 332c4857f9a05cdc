"""Helpers for running vectorized kernels on text columns, including word tokenization and shingling."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
SLICE_ROWS = 10_000
BATCH_BYTES = 8 << 20
# Kernels that process each distinct word once use slices large enough to hold a whole batch.
WIDE_SLICE_BYTES = BATCH_BYTES + SLICE_BYTES

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES`` unless the session already configures a size.

    Spark's default is eight times larger, and several copies of each batch are held off-heap on the executor.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, BATCH_BYTES)


def sanitize_text(column: str = "text") -> Column:
    """Convert the column to valid UTF-8 and replace nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to slices of sanitized, non-null text as an Arrow UDF returning ``return_type``."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(text_slice) for text_slice in iter_slices(texts, slice_bytes)]
        )

    # The UDF is deterministic, but marking it otherwise stops the optimizer from re-evaluating it in filters.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(
        sanitize_text(column)
    )


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of a string or binary array of at most ``slice_bytes``. An oversized value gets its own slice."""
    offsets, _ = get_offsets_and_bytes(values)
    start = 0
    while start < len(values):
        max_end = (
            int(np.searchsorted(offsets, offsets[start] + slice_bytes, "right")) - 1
        )
        end = min(max(max_end, start + 1), start + SLICE_ROWS)
        yield values[start:end]
        start = end


def get_offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return offsets and a zero-copy view of the bytes, where value ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def pack_binary_array(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build a binary array with one element per segment ``values[bounds[i]:bounds[i + 1]]``."""
    offsets = pa.array(bounds.astype(np.int64) * values.itemsize, pa.int32()).buffers()[
        1
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def unpack_binary_array(
    binaries: pa.Array, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bounds and values of a binary array. Inverse of ``pack_binary_array``."""
    offsets, data = get_offsets_and_bytes(binaries)
    return offsets // np.dtype(dtype).itemsize, data.view(dtype)


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build a list array with one list per segment ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Zip the named arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    bounds[1:] = sizes
    return np.cumsum(bounds, out=bounds)


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each value belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start, ..., start + size - 1``."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words, where text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    bounds: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


def split_words(texts: pa.Array, separators: bytes = b"") -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace and any additional ASCII ``separators``."""
    if separators:
        offsets, data = get_offsets_and_bytes(texts)
        normalized = data.tobytes().translate(
            bytes.maketrans(separators, b" " * len(separators))
        )
        texts = pack_binary_array(offsets, np.frombuffer(normalized, np.uint8)).view(
            pa.string()
        )
    trimmed = pc.ascii_lower(pc.ascii_trim_whitespace(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = words.flatten().dictionary_encode()
    return TokenizedTexts(
        words.offsets.to_numpy().astype(np.int64),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bounds and 64-bit hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words yields one shingle. A text with no words yields none.
    """
    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    # Zero-pad after each text so that a short text still forms one full shingle.
    starts = words.bounds[:-1] + np.arange(len(texts)) * width
    padded_hashes = np.zeros(len(words.codes) + len(texts) * width, np.uint64)
    padded_hashes[concat_ranges(starts, word_counts)] = words.hashes()[words.codes]
    hashes = padded_hashes
    for shift in range(1, width):
        hashes = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + padded_hashes[shift:]
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    return sizes_to_bounds(shingle_counts), mix64(
        hashes[concat_ranges(starts, shingle_counts)]
    )
