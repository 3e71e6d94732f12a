"""Link 64-bit fingerprints within a small Hamming distance using a range join on popcounts.

Each fingerprint is embedded as a point whose coordinates are the popcounts of its segments.
Flipping a bit changes one coordinate by one, so the Manhattan distance between two points is a
lower bound on the Hamming distance between their fingerprints.

A *grid* partitions the space by a subset of the segments. Points within distance ``r`` differ in
at most ``r`` segments, so they share a cell in at least one of ``r + 1`` grids over disjoint
subsets. Oversized cells are recursively partitioned by the remaining segments, so the depth
adapts to the data. Within a cell, candidate pairs are filtered by Manhattan distance and then
verified by exact Hamming distance.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.columns import nested_literal
from loanloom.llm.batches import map_group_batches
from loanloom.operators.frames import union_all
from loanloom.operators.joins import lookup_join
from loanloom.sources.scratch import materialize

FINGERPRINT_BITS = 64
# The grid count multiplies at each level. Past this limit, oversized cells are compared in tiles.
MAX_GRIDS = 1024


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segment_bits: int = 2,
    cell_size: int = 2048,
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning the components of pairs within ``max_distance`` bits.

    Each task emits a spanning forest of the pairs it finds, so the edge count of a dense cluster
    is linear in its size. ``segment_bits`` and ``cell_size`` only affect performance: popcounts
    of wide segments concentrate around their mean and are less selective.
    """
    if (
        FINGERPRINT_BITS % segment_bits
        or not 0 <= max_distance < FINGERPRINT_BITS // segment_bits
    ):
        raise ValueError(
            "Segments must divide 64 bits and outnumber the bits that may differ"
        )
    distinct = fingerprints.select("fingerprint").distinct()
    points = materialize(
        distinct.withColumn("point", embed_popcounts("fingerprint", segment_bits)),
        "points",
    )
    cells = union_all(
        _partition_into_cells(points, max_distance, segment_bits, cell_size)
    )
    return map_group_batches(
        cells, "cell", partial(_link_cells, max_distance), "a long, b long"
    )


def embed_popcounts(fingerprint: str, segment_bits: int) -> Column:
    """Replace each segment with the unary encoding of its popcount.

    With this encoding, the Manhattan distance between two points is the popcount of their XOR.
    """
    unary = nested_literal(
        [_to_signed(2**count - 1) for count in range(segment_bits + 1)], "array<long>"
    )
    mask = unary[segment_bits]
    counts = [
        F.shiftleft(
            unary[F.bit_count(F.shiftright(fingerprint, shift).bitwiseAND(mask))], shift
        )
        for shift in range(0, FINGERPRINT_BITS, segment_bits)
    ]
    return reduce(lambda acc, count: acc.bitwiseOR(count), counts)


def _partition_into_cells(
    points: DataFrame, max_distance: int, segment_bits: int, cell_size: int
) -> Iterator[DataFrame]:
    """Yield each level's ``cell`` assignments, so any two points in range share a small cell."""
    fan_out = max_distance + 1
    columns = ["cell", "fingerprint", "point"]
    remaining = points.withColumn("grid", F.lit(0))
    for masks in _grid_levels(fan_out, segment_bits):
        first_grid = F.col("grid") * fan_out
        child_grids = F.explode(
            F.sequence(first_grid, first_grid + max_distance)
        ).alias("grid")
        cell_key = F.col("point").bitwiseAND(
            nested_literal(masks, "array<long>")[F.col("grid")]
        )
        assigned = remaining.select("fingerprint", "point", child_grids)
        assigned = assigned.withColumn("cell", F.xxhash64("grid", cell_key))
        oversized_cells = (
            assigned.groupBy("cell").count().filter(F.col("count") > cell_size)
        )
        oversized_cells = materialize(oversized_cells, "cells")
        if oversized_cells.isEmpty():
            yield assigned.select(*columns)
            return
        with_counts = materialize(
            lookup_join(assigned, oversized_cells, "cell", "left"), "points"
        )
        yield with_counts.filter(F.isnull("count")).select(*columns)
        remaining = with_counts.filter(F.isnotnull("count"))

    # Hash-partition cells that are still oversized into blocks, with one tile per pair of blocks.
    num_blocks = F.ceil(2 * F.col("count") / cell_size)
    block_id = F.pmod(F.xxhash64("fingerprint"), num_blocks)
    replicated = remaining.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    tile = F.xxhash64("cell", F.least(block_id, "other"), F.greatest(block_id, "other"))
    yield replicated.filter(block_id != F.col("other")).withColumn("cell", tile).select(
        *columns
    )


def _grid_levels(fan_out: int, segment_bits: int) -> Iterator[list[int]]:
    """For each level, yield one bitmask per grid selecting the segments it partitions by."""
    segments = [
        (2**segment_bits - 1) << shift
        for shift in range(0, FINGERPRINT_BITS, segment_bits)
    ]
    masks = [0]
    while len(masks) * fan_out <= MAX_GRIDS:
        unused = [
            [segment for segment in segments if not segment & mask] for mask in masks
        ]
        if min(map(len, unused)) < fan_out:
            return
        masks = [
            mask | sum(remaining[child::fan_out])
            for mask, remaining in zip(masks, unused)
            for child in range(fan_out)
        ]
        yield list(map(_to_signed, masks))


def _link_cells(max_distance: int, batch: pa.RecordBatch) -> list[np.ndarray]:
    cells = batch["cell"].to_numpy()
    points = batch["point"].to_numpy().view(np.uint64)
    nodes, row_to_node = np.unique(batch["fingerprint"].to_numpy(), return_inverse=True)
    bits = nodes.view(np.uint64)
    roots = np.arange(len(nodes))

    rows = np.arange(len(cells))
    remaining_in_cell = np.searchsorted(cells, cells, side="right") - rows - 1
    for step in range(1, remaining_in_cell.max() + 1):
        rows = rows[remaining_in_cell[rows] >= step]
        candidates = rows[
            np.bitwise_count(points[rows] ^ points[rows + step]) <= max_distance
        ]
        a = row_to_node[candidates]
        b = row_to_node[candidates + step]
        verified = np.bitwise_count(bits[a] ^ bits[b]) <= max_distance
        roots = _union_roots(roots, a[verified], b[verified])

    has_parent = roots != np.arange(len(nodes))
    return [nodes[roots[has_parent]], nodes[has_parent]]


def _union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair using vectorised union-find with full path compression."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        roots[np.maximum(a, b)] = np.minimum(a, b)
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _to_signed(bits: int) -> int:
    return bits - 2**FINGERPRINT_BITS if bits >> (FINGERPRINT_BITS - 1) else bits
