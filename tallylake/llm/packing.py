"""Bin packing of documents into training sequences using best-two-fit (Friesen and Langston, 1991).

A sequence is filled greedily, longest piece first. Its shortest piece is then replaced with two
unpacked pieces if they leave less unused capacity.

The packing depends only on piece lengths. Spark therefore counts the pieces of each length, the plan
is computed once on the driver from those counts, and Spark assigns the pieces to the planned positions. The
result is a single global packing at any scale, while the size of the plan depends only on the capacity.
"""

from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.llm.batches import (
    Columns,
    sizes_to_offsets,
    to_binary_array,
    enumerate_items,
    map_batches,
)
from tallylake.llm.corpus import select_document_texts
from tallylake.llm.tokenizing import ChunkEncoder
from tallylake.session import get_shuffle_partitions
from tallylake.workspace import create_metadata_df, write_temp_table

SHARDS_PER_PARTITION = 4
PLACEMENT_SCHEMA = "length bigint, _first_rank bigint, _last_rank bigint, _copies bigint, _first_sequence bigint, _first_offset bigint"


def tokenize_and_split_documents(
    documents: DataFrame, tokenizer: ChunkEncoder, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize whole documents, append ``eos_id`` to each, and split those that exceed ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and the packed ``ids``. Only a document's
    first piece can be shorter than the capacity. A null or empty text yields one piece containing ``eos_id``.
    """
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_and_split(batch: pa.RecordBatch) -> Columns:
        token_ids, offsets = broadcast_tokenizer.value.encode(batch["text"])
        extra_piece_counts, remainders = np.divmod(np.diff(offsets), capacity)
        row_indices, piece_indices = enumerate_items(extra_piece_counts + 1)
        ends = remainders[row_indices] + 1 + piece_indices * capacity
        lengths = np.minimum(ends, capacity)
        packed_ids = to_binary_array(
            np.insert(token_ids, offsets[1:], eos_id), sizes_to_offsets(lengths)
        )
        return (
            batch["doc_id"].take(row_indices),
            piece_indices,
            ends - lengths,
            lengths,
            packed_ids,
        )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(select_document_texts(documents), tokenize_and_split, schema)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, both contiguous from 0.

    Pieces must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; anything else is an error.
    Other columns are preserved, but an existing ``sequence_id`` or ``offset`` is replaced. Ties between pieces
    of equal length are broken by their ids, and duplicate rows are each placed separately.
    """
    spark = pieces.sparkSession
    with_row_struct = pieces.drop("sequence_id", "offset").select(
        "doc_id", "piece", "length", F.struct("*").alias("_row")
    )
    materialized = write_temp_table(with_row_struct, "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(materialized.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces are not from 1 to {capacity} tokens long"
        )

    placements = create_metadata_df(
        spark,
        _iter_placements(plan_sequences(counts, capacity)),
        StructType.fromDDL(PLACEMENT_SCHEMA),
    )
    relative_rank = F.col("_rank") - F.col("_first_rank")
    return (
        _rank_within_length(materialized, counts)
        .join(F.broadcast(placements), "length")
        .filter(F.col("_rank").between(F.col("_first_rank"), F.col("_last_rank")))
        .select(
            "_row.*",
            (
                F.col("_first_sequence")
                + F.call_function("div", relative_rank, F.col("_copies"))
            ).alias("sequence_id"),
            (
                F.col("_first_offset")
                + relative_rank % F.col("_copies") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its packed ``ids`` and the ordered ``doc_ids`` and ``lengths`` of its pieces."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


@dataclass(frozen=True)
class SequenceLayout:
    """A sequence's piece counts by length, and the number of sequences that use this layout."""

    lengths: Counter
    sequences: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[SequenceLayout]:
    """Build a best-two-fit packing plan from piece counts by length.

    The same layout repeats until too few pieces of some length remain, so each layout is computed once. Its
    last use leaves fewer than ``capacity`` pieces of some length, and less than half of the previous count.
    This bounds the number of layouts by ``capacity * (log2(capacity) + 2)``, regardless of the number of pieces.
    """
    remaining, plan = _RemainingPieces(counts), []
    while remaining.lengths:
        selected, free_space = Counter(), capacity
        while length := remaining.longest_within(free_space):
            selected[length] = min(remaining.counts[length], free_space // length)
            remaining.take(length, selected[length])
            free_space -= length * selected[length]
        if free_space and selected.total() > 1:
            shortest = min(selected)
            if pair := remaining.best_pair(shortest + 1, shortest + free_space):
                remaining.take(shortest, -1)
                for length in pair:
                    remaining.take(length, 1)
                selected = selected - Counter([shortest]) + Counter(pair)
        num_repeats = min(
            remaining.counts[length] // count for length, count in selected.items()
        )
        for length, count in selected.items():
            remaining.take(length, count * num_repeats)
        plan.append(SequenceLayout(selected, 1 + num_repeats))
    return plan


class _RemainingPieces:
    """Counts of unpacked pieces by length, and the available lengths in ascending order."""

    def __init__(self, counts: Mapping[int, int]):
        self.counts = +Counter(counts)
        self.lengths = sorted(self.counts)

    def take(self, length: int, count: int) -> None:
        """Remove ``count`` pieces of this length; a negative count adds them back."""
        was_available = self.counts[length] > 0
        self.counts[length] -= count
        if was_available and not self.counts[length]:
            self.lengths.pop(bisect_right(self.lengths, length) - 1)
        elif self.counts[length] and not was_available:
            insort(self.lengths, length)

    def longest_within(self, max_length: int) -> int:
        """Return the largest available length up to ``max_length``, or 0 if there is none."""
        position = bisect_right(self.lengths, max_length)
        return self.lengths[position - 1] if position else 0

    def best_pair(self, min_total: int, max_total: int) -> tuple[int, int] | None:
        """Return the two lengths with the largest sum in range; ties go to the most even pair to save short pieces."""
        best = None
        for position in reversed(range(bisect_right(self.lengths, max_total // 2))):
            shorter = self.lengths[position]
            longer = self.longest_within(max_total - shorter)
            if shorter + longer >= min_total and (
                longer > shorter or self.counts[shorter] > 1
            ):
                best = (longer, shorter)
                min_total = shorter + longer + 1
                if min_total > max_total:
                    break
        return best


def _iter_placements(plan: list[SequenceLayout]) -> Iterator[dict[str, int]]:
    """Yield the range of piece ranks and the starting position for each length in each layout."""
    sequence_id, assigned_counts = 0, Counter()
    for layout in plan:
        offset = 0
        for length, count in sorted(layout.lengths.items(), reverse=True):
            yield {
                "length": length,
                "_first_rank": assigned_counts[length],
                "_last_rank": assigned_counts[length] + count * layout.sequences - 1,
                "_copies": count,
                "_first_sequence": sequence_id,
                "_first_offset": offset,
            }
            assigned_counts[length] += count * layout.sequences
            offset += count * length
        sequence_id += layout.sequences


def _rank_within_length(pieces: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Add ``_rank``, a zero-based row number among the pieces of each length.

    A frequent length is split into shards that are ranked independently. The shard count is at most the number
    of lengths plus ``SHARDS_PER_PARTITION`` per shuffle partition, so the shard sizes can be broadcast.
    """
    spark = pieces.sparkSession
    rows_per_shard = (
        sum(counts.values()) // (SHARDS_PER_PARTITION * get_shuffle_partitions(spark))
        + 1
    )
    shard_counts = (
        {"length": length, "_shards": count // rows_per_shard + 1}
        for length, count in counts.items()
    )
    shard_counts = create_metadata_df(
        spark, shard_counts, StructType.fromDDL("length bigint, _shards bigint")
    )
    sharded = pieces.join(F.broadcast(shard_counts), "length").withColumn(
        "_shard", F.pmod(F.xxhash64("doc_id", "piece"), F.col("_shards"))
    )
    shard_size = F.count(F.lit(1))
    shard_offsets = sharded.groupBy("length", "_shard").agg(
        (
            F.sum(shard_size).over(Window.partitionBy("length").orderBy("_shard"))
            - shard_size
        ).alias("_earlier")
    )
    rank_in_shard = (
        F.row_number().over(
            Window.partitionBy("length", "_shard").orderBy("doc_id", "piece")
        )
        - 1
    )
    return sharded.join(F.broadcast(shard_offsets), ["length", "_shard"]).withColumn(
        "_rank", F.col("_earlier") + rank_in_shard
    )
