"""Connected components within groups, computed without materializing all pairs of a group.

Members are compared in tiles of bounded weight. Pairs already known to be connected are skipped,
and a tile emits at most one edge per member.

Most groups fit in one tile. A larger group is split into blocks, each of which is compared with itself and with
the group's pivot, an arbitrary member. For a large group of near-duplicates, this connects almost all
members in linear time. The remaining unmatched members are then compared with every block, so no connection is missed.
"""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm.batches import (
    BATCH_BYTES,
    Columns,
    split_ranges_by_size,
    get_bytes_and_offsets,
    map_partitions,
)
from tallylake.llm.components import find_component_roots
from tallylake.operators.joins import broadcast_if_small
from tallylake.operators.skew import HotKeys, lookup_join
from tallylake.workspace import write_temp_table, write_temp_table_with_count

TILE_KEYS = ["group", "row", "column"]

# Preprocesses an array of payloads and returns a vectorized match predicate over pairs of indices into it.
Comparison = Callable[[pa.Array], Callable[[np.ndarray, np.ndarray], np.ndarray]]


def connect_within_groups(
    members: DataFrame,
    hot_keys: HotKeys,
    payloads: DataFrame,
    compare: Comparison,
    block_weight: int,
) -> DataFrame:
    """Connect matching members of each group, returning ``node`` and ``root`` as in ``find_component_roots``.

    ``members`` has ``group``, ``doc_id`` and ``weight``, and is read twice; a document may be in many groups.
    ``hot_keys`` holds its skewed groups. ``payloads`` maps each ``doc_id`` to the text or binary ``payload`` to compare.
    """
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("size"),
        _blocks(F.sum("weight"), F.count("*"), block_weight).alias("blocks"),
        _rotate_right(F.min(_rotate_right(F.col("doc_id"), 8)), 56).alias("pivot"),
    )
    members = lookup_join(
        members, group_stats.filter(F.col("size") > 1).drop("size"), hot_keys
    )
    members, large_group_row_count = write_temp_table_with_count(
        members, "members", F.col("blocks") > 1
    )

    assigned_block = _assign_block("blocks")
    block_ids = F.when(
        F.col("doc_id") == F.col("pivot"), _index_range("blocks")
    ).otherwise(F.array(assigned_block))
    assignments = members.withColumn("block", F.explode(block_ids)).withColumns(
        {"row": F.col("block"), "column": F.col("block"), "label": F.col("doc_id")}
    )
    needs_second_pass = (F.col("blocks") > 1) & (F.col("block") == assigned_block)
    edges = _link_tiles(
        assignments.withColumn("goes_on", needs_second_pass), payloads, compare
    )
    if large_group_row_count:
        edges = write_temp_table(edges, "links")
        assignments = _assign_unmatched_to_tiles(
            edges.filter("goes_on"), hot_keys, block_weight
        )
        edges = edges.union(
            _link_tiles(
                assignments.withColumn("goes_on", F.lit(False)), payloads, compare
            )
        )
    return find_component_roots(
        edges.select(F.col("doc_id").alias("node"), F.col("label").alias("neighbour"))
    )


def _rotate_right(value: Column, bits: int) -> Column:
    """Rotate a 64-bit value right, so that ids sort by their low bits regardless of their range."""
    return F.shiftrightunsigned(value, bits).bitwiseOR(F.shiftleft(value, 64 - bits))


def _assign_unmatched_to_tiles(
    members: DataFrame, hot_keys: HotKeys, block_weight: int
) -> DataFrame:
    """Pair each unmatched block with itself and all later blocks; the blocks of the pivot's component come last."""
    is_unmatched = F.col("label") != F.col("pivot")
    block_counts = members.groupBy("group").agg(
        *(
            _blocks(
                F.sum(F.when(condition, F.col("weight"))),
                F.count_if(condition),
                block_weight,
            ).alias(name)
            for name, condition in (
                ("stray_blocks", is_unmatched),
                ("pivot_blocks", ~is_unmatched),
            )
        )
    )
    block_id = F.when(is_unmatched, _assign_block("stray_blocks")).otherwise(
        F.col("stray_blocks") + _assign_block("pivot_blocks")
    )
    return (
        lookup_join(members, block_counts.filter(F.col("stray_blocks") > 0), hot_keys)
        .withColumns(
            {
                "block": block_id,
                "met": F.col("stray_blocks")
                + is_unmatched.cast("int") * F.col("pivot_blocks"),
            }
        )
        .withColumn("other", F.explode(_index_range("met")))
        .withColumns(
            {"row": F.least("block", "other"), "column": F.greatest("block", "other")}
        )
    )


def _blocks(total_weight: Column, member_count: Column, block_weight: int) -> Column:
    return F.least(F.ceil(total_weight / block_weight), member_count)


def _assign_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("group", "doc_id"), F.col(block_count_col))


def _index_range(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _link_tiles(
    assignments: DataFrame, payloads: DataFrame, compare: Comparison
) -> DataFrame:
    """Emit an edge from one member of each label to the first connected ``label`` in its tile, if the labels differ.

    The pivot's label sorts first. Members flagged for the second pass (``goes_on``) are always emitted.
    """
    assignments = assignments.select(
        "doc_id", *TILE_KEYS, "block", "label", "weight", "pivot", "goes_on"
    )
    tiles = payloads.join(broadcast_if_small(assignments), "doc_id").repartition(
        *TILE_KEYS
    )

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _rebatch_by_tile(batches):
            is_relabelled, roots = _connect_batch(batch, compare)
            row_indices = np.flatnonzero(
                is_relabelled | batch["goes_on"].to_numpy(zero_copy_only=False)
            )
            output = batch.select(
                ["group", "doc_id", "weight", "pivot", "goes_on"]
            ).take(row_indices)
            yield *output.columns, batch["label"].take(roots[row_indices])

    schema = "group bigint, doc_id bigint, weight bigint, pivot bigint, goes_on boolean, label bigint"
    return map_partitions(
        tiles.sortWithinPartitions(
            *TILE_KEYS, F.col("label") != F.col("pivot"), "label"
        ),
        emit_edges,
        schema,
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into batches of bounded size without splitting a tile."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        tile_starts = np.flatnonzero(_run_starts(batch, TILE_KEYS))
        for start_tile, end_tile in split_ranges_by_size(
            get_bytes_and_offsets(batch["payload"])[1][tile_starts], BATCH_BYTES
        ):
            yield batch[tile_starts[start_tile] : tile_starts[end_tile]]
        pending = [batch[start:] for start in tile_starts[-1:]]
    yield from pending


def _run_starts(batch: pa.RecordBatch, columns: list[str]) -> np.ndarray:
    values = np.column_stack([batch[name].to_numpy() for name in columns])
    return np.append(True, (values[1:] != values[:-1]).any(axis=1))[: len(batch)]


def _connect_batch(
    batch: pa.RecordBatch, compare: Comparison
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the first row of each label merged into an earlier one, and each row's root index.

    Vectorized across tiles: each row is compared with the row that follows it at a distance of 1, 2, and so on.
    """
    is_match = compare(batch["payload"])
    row_indices = np.arange(len(batch))
    tile_ids = np.cumsum(_run_starts(batch, TILE_KEYS))
    is_label_start = _run_starts(batch, [*TILE_KEYS, "label"])
    tile_ends = np.searchsorted(tile_ids, tile_ids, "right")
    roots = np.maximum.accumulate(row_indices * is_label_start)
    # In a two-block tile, skip pairs within the same block; another tile covers them.
    side = np.where(
        batch["row"].to_numpy() == batch["column"].to_numpy(),
        row_indices,
        batch["block"].to_numpy(),
    )
    active = row_indices
    for distance in count(1):
        active = active[active + distance < tile_ends[active]]
        if not len(active):
            break
        candidates = active[
            (roots[active] != roots[active + distance])
            & (side[active] != side[active + distance])
        ]
        if len(candidates):
            matches = candidates[is_match(candidates, candidates + distance)]
            roots = _union_sets(roots, matches, matches + distance)
    return is_label_start & (roots != row_indices), roots


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of each pair of rows; ``roots`` holds the smallest row index in each row's set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left_roots = roots[left[is_disjoint]]
        right_roots = roots[right[is_disjoint]]
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots
