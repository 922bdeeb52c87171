"""Pack documents into training sequences with best-fit decreasing (Ding et al., 2024), avoiding unnecessary splits.

The result matches a single global pass over all pieces. Pieces of equal length are interchangeable, so planning needs
only a length histogram, which has at most `capacity` entries regardless of corpus size. Spark then assigns the pieces
to the planned placement runs.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.llm.kernels.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    iter_text_blocks,
)
from forgelake.llm.kernels.tokens import CachingEncoder
from forgelake.llm.rows import (
    assign_by_plan,
    hash_row,
    text_bytes,
    unnest_row,
    nest_row,
)
from forgelake.llm.tokenization import BLOCK_BYTES, TokenizerFile
from forgelake.scratch import materialize


class PlacementRun(NamedTuple):
    """Assignment of `count` pieces of equal `length`, starting at rank `first`, to consecutive sequences.

    Starting at `sequence`, every sequence in the run receives `each` pieces after its `used` existing tokens.
    """

    length: int
    first: int
    count: int
    sequence: int
    each: int
    used: int


class OpenSequences:
    """Ranges of sequence ids indexed by remaining capacity, with a max segment tree for best-fit lookup."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._ranges: list[list[range]] = [[] for _ in range(capacity + 1)]

    def add(self, free_space: int, sequences: range) -> None:
        if free_space and sequences:
            self._ranges[free_space].append(sequences)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fit range for `length` in logarithmic time. Return `(free_space, sequences)` or None."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._greatest[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        sequences = self._ranges[free_space].pop()
        self._update(free_space)
        return free_space, sequences

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._greatest[node] = free_space if self._ranges[free_space] else 0
        while node := node // 2:
            self._greatest[node] = max(
                self._greatest[2 * node], self._greatest[2 * node + 1]
            )


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Iterator[PlacementRun]:
    """Place `counts[length]` pieces of each length, longest first, each into the best-fitting open sequence.

    A sequence that receives a piece remains the best fit for that length until it runs out of space. Each length
    adds at most three ranges, so the bound on the number of runs depends only on `capacity`.
    """
    if not all(length is not None and 0 < length <= capacity for length in counts):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    open_sequences = OpenSequences(capacity)
    num_sequences = 0
    for length in sorted(counts, reverse=True):
        num_placed = 0
        while num_remaining := counts[length] - num_placed:
            best_fit = open_sequences.take_tightest(length)
            free_space, sequences = best_fit or (
                capacity,
                range(num_sequences, num_sequences + num_remaining),
            )
            per_sequence = min(free_space // length, num_remaining)
            num_filled = min(len(sequences), num_remaining // per_sequence)
            yield PlacementRun(
                length,
                num_placed,
                num_filled * per_sequence,
                sequences.start,
                per_sequence,
                capacity - free_space,
            )
            num_placed += num_filled * per_sequence
            open_sequences.add(
                free_space - per_sequence * length, sequences[:num_filled]
            )
            if best_fit:
                open_sequences.add(free_space, sequences[num_filled:])
            else:
                num_sequences += num_filled


def tokenize_and_split(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split only documents longer than `capacity` into pieces of that size.

    Each piece has `doc_id`, its index `piece`, its token `start` and `length` within the document, and its token
    `ids` encoded as little-endian uint32. A null or empty text yields only `end_id`. Duplicate rows and null ids
    are processed like any other row. Other columns are ignored, and empty input gives empty output.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"),
        text_bytes(F.make_valid_utf8("text")).alias("text"),
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return texts.mapInArrow(
        partial(_tokenize_batches, tokenizer.definition, capacity, end_id), schema
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Pack rows contiguously by `length`, adding each row's `sequence_id` and its `offset` in that sequence.

    Sequence ids start at 0. Pieces of equal length are ordered by row hash, so the result is independent of row
    order and partitioning. A length that is null or outside 1 to `capacity` raises an error.
    """
    rows = materialize(
        nest_row(pieces, kind=F.col("length").cast("long"), lot=hash_row(pieces))
    )
    assigned = assign_by_plan(
        rows,
        partial(best_fit_decreasing, capacity=capacity),
        "sequence long, each long, used long",
    )
    offset = F.col("used") + F.col("place") % F.col("each") * F.col("kind")
    return unnest_row(
        assigned, sequence_id=F.expr("sequence + place div each"), offset=offset
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated token `ids` and its pieces' ordered `doc_ids` and `lengths`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids",
                F.lit(b""),
                lambda acc, token_ids: F.concat(acc, token_ids),
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _tokenize_batches(
    definition: str, capacity: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = CachingEncoder(definition)
    for batch in batches:
        row_offset = 0
        for block in iter_text_blocks(batch["text"], BLOCK_BYTES):
            token_ids, offsets = encoder.encode(block)
            token_ids = np.insert(token_ids, offsets[1:], end_id).astype("<u4")
            doc_lengths = np.diff(offsets) + 1
            counts = (doc_lengths + capacity - 1) // capacity
            doc_idx = offsets_to_segment_ids(lengths_to_offsets(counts))
            piece_idx = concat_ranges(np.zeros_like(counts), counts)
            piece_lengths = np.minimum(
                doc_lengths[doc_idx] - piece_idx * capacity, capacity
            )
            buffers = [
                None,
                pa.py_buffer(4 * lengths_to_offsets(piece_lengths)),
                pa.py_buffer(token_ids),
            ]
            columns = {
                "doc_id": batch["doc_id"].take(row_offset + doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": piece_lengths,
                "ids": pa.Array.from_buffers(
                    pa.large_binary(), len(piece_idx), buffers
                ).cast(pa.binary()),
            }
            yield pa.record_batch(columns)
            row_offset += len(doc_lengths)
