"""Pack documents into fixed-length sequences with little padding.

Shortest-pack-first histogram packing (Krell et al., 2021) only needs a histogram of lengths,
so the size of the packing plan scales with the sequence length rather than the corpus size.
"""

import heapq
from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.frames import unique_column_name, with_group_row_number
from tripflow.llm.subwords import BytePairs
from tripflow.llm.texts import (
    WIDE_SLICE_BYTES,
    sizes_to_bounds,
    pack_binary_array,
    concat_ranges,
    iter_slices,
    sanitize_text,
)
from tripflow.workspace import materialize

_PIECES_PER_BATCH = 1024
_RUN_FIELDS = [
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
]


class PackingPattern(NamedTuple):
    """A layout of piece ``lengths`` totalling ``used`` tokens, shared by ``sequences`` sequences."""

    used: int
    lengths: tuple[int, ...]
    sequences: int


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: BytePairs, capacity: int = 1024, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it into pieces of ``capacity`` tokens plus a remainder.

    Returns one row per piece with ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian uint32). Other columns are dropped. A null or empty text yields
    only the EOS token. All rows are processed, including duplicates and rows with a null id.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in iter_slices(batch["text"], WIDE_SLICE_BYTES):
                pieces = _pieces(
                    batch["doc_id"][row_offset:],
                    *vocabulary.encode(texts),
                    capacity,
                    eos_id,
                )
                yield from pieces.to_batches(_PIECES_PER_BATCH)
                row_offset += len(texts)

    texts = docs.select("doc_id", sanitize_text().alias("text"))
    return texts.mapInArrow(
        tokenize_batches,
        f"doc_id {texts.dtypes[0][1]}, start long, length long, doc_tokens long, ids binary",
    )


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both zero-based and gapless, to the output of ``tokenize_into_pieces``.

    Pieces of equal length are assigned to slots in order of a hash of ``doc_id`` and ``start``,
    so the result is deterministic. Duplicate pieces each get their own slot.
    """
    pieces = materialize(pieces, "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    rank_name = unique_column_name(pieces, "rank")
    run_name = unique_column_name(pieces, "run")
    plan = np.array(
        list(_iter_placement_runs(shortest_pack_first(histogram, capacity))), np.int64
    ).reshape(-1, len(_RUN_FIELDS))
    runs = pieces.sparkSession.createDataFrame(pa.table(list(plan.T), _RUN_FIELDS))
    runs = runs.select(F.struct("*").alias(run_name))
    rank, run = F.col(rank_name), F.col(run_name)
    join_condition = (
        (F.col("length") == run["length"])
        & (rank >= run["first_rank"])
        & (rank < run["end_rank"])
    )
    joined_df = with_group_row_number(
        pieces, rank_name, "length", ["doc_id", "start"]
    ).join(F.broadcast(runs), join_condition)

    index_in_run = rank - run["first_rank"]
    placement_columns = {
        "sequence_id": run["first_sequence"]
        + F.call_function("div", index_in_run, run["per_sequence"]),
        "offset": run["first_offset"]
        + index_in_run % run["per_sequence"] * run["length"],
    }
    return joined_df.withColumns(placement_columns).drop(rank_name, run_name)


def sequences(
    packed_df: DataFrame, capacity: int = 1024, padding_id: int = 0
) -> DataFrame:
    """Aggregate ``pack`` output into one row per sequence: padded ``ids``, per-piece ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(
                concatenated_ids, 4 * capacity, F.lit(padding_id.to_bytes(4, "little"))
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign lengths in descending order to the least-filled sequences, opening new ones when none has room.

    All sequences that share a pattern are updated in one step. Each length adds at most two patterns.
    """
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if patterns and patterns[0].used + length <= capacity:
                shortest = heapq.heappop(patterns)
                assigned = min(remaining, shortest.sequences)
                heapq.heappush(
                    patterns,
                    PackingPattern(
                        shortest.used + length, (*shortest.lengths, length), assigned
                    ),
                )
                if assigned < shortest.sequences:
                    heapq.heappush(
                        patterns,
                        shortest._replace(sequences=shortest.sequences - assigned),
                    )
                remaining -= assigned
            else:
                # No existing sequence has room, so fill each new one with as many pieces of this length as fit.
                per_sequence = min(capacity // length, remaining)
                heapq.heappush(
                    patterns,
                    PackingPattern(
                        per_sequence * length,
                        (length,) * per_sequence,
                        remaining // per_sequence,
                    ),
                )
                remaining %= per_sequence
    return sorted(patterns, reverse=True)


def _iter_placement_runs(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_RUN_FIELDS`` tuple per pattern and length, mapping a range of piece ranks to their slots."""
    next_rank: dict[int, int] = {}
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, group in groupby(pattern.lengths):
            per_sequence = len(list(group))
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + per_sequence * pattern.sequences
            yield length, first_rank, next_rank[
                length
            ], first_sequence, per_sequence, offset
            offset += per_sequence * length
        first_sequence += pattern.sequences


def _pieces(
    doc_ids: pa.Array, bounds: np.ndarray, ids: np.ndarray, capacity: int, eos_id: int
) -> pa.Table:
    token_counts = np.diff(bounds) + 1
    piece_counts = -(-token_counts // capacity)
    doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
    lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
    ids_with_eos = pack_binary_array(
        sizes_to_bounds(lengths),
        np.insert(ids, bounds[1:], eos_id).astype("<u4", copy=False),
    )
    return pa.table(
        dict(
            doc_id=doc_ids.take(doc_indices),
            start=starts,
            length=lengths,
            doc_tokens=token_counts[doc_indices],
            ids=ids_with_eos,
        )
    )
