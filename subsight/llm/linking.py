"""Verify candidate sets exactly and cluster the similar ones, without materializing pairs.

Candidates are grouped into cells: a probe-side member (``probes``) may be similar to any indexed
member (``listed``) of its cell. Sets are verified in tiles of bounded size, and each tile returns
only a spanning forest of its matches.

The first pass shuffles every set once, to its ``family``: the smallest cell that it probes. This
connects nearly all members of a near-duplicate cluster, regardless of its size. The second pass
verifies all candidates that are still in different components, so no match is missed.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subsight.llm.arrays import unpack_binary_column
from subsight.operators.core.components import find_connected_components
from subsight.operators.core.joins import null_safe_join
from subsight.sources.scratch import materialize

# Fixed cost added to each set's size, so that slices of very small sets are also bounded.
_SET_OVERHEAD = 256
# Approximate number of members replicated to every slice of a family to connect the slices.
_WITNESSES = 8


def find_similar_components(
    members: DataFrame, sets: DataFrame, percent: int, slice_elements: int
) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the smallest node in its connected component.

    ``members`` has ``cell``, ``node``, ``size``, ``probes`` and ``listed``; ``cell`` is the node id
    of an indexed member. ``sets`` has ``node`` and ``elements``. Both are read several times.
    """
    families = materialize(
        members.filter("probes")
        .groupBy("node", "size")
        .agg(F.min("cell").alias("family")),
        "families",
    )
    initial_edges = _verify_candidates(
        _build_family_tiles(families, slice_elements), sets, percent
    )
    roots = find_connected_components(initial_edges, "node", "root")

    unresolved = materialize(
        _find_unresolved_members(members, families, roots), "undecided"
    )
    new_edges = _verify_candidates(
        _build_remaining_tiles(unresolved, slice_elements), sets, percent
    )
    return find_connected_components(roots.unionByName(new_edges), "node", "root")


def _slices(condition: Column, slice_elements: int) -> Column:
    """Return an aggregate counting the slices needed for the sets that satisfy ``condition``."""
    total_size = F.sum(F.when(condition, F.col("size") + _SET_OVERHEAD))
    return F.least(F.ceil(total_size / slice_elements), F.count_if(condition))


def _node_hash_bucket(num_buckets_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(num_buckets_col))


def _build_family_tiles(families: DataFrame, slice_elements: int) -> DataFrame:
    """Build one tile per family slice, replicating the family's representative to every tile."""
    sizes = families.groupBy("family").agg(
        _slices(F.lit(True), slice_elements).alias("slices"),
        F.count("*").alias("count"),
    )
    representatives = sizes.withColumn("node", F.col("family"))
    members = null_safe_join(families.filter("node != family"), sizes, ["family"]).drop(
        "size"
    )
    is_replicated = (F.col("node") == F.col("family")) | (
        _node_hash_bucket("count") < _WITNESSES
    )
    slice_ids = F.when(is_replicated, F.sequence(F.lit(0), F.col("slices") - 1))
    return (
        representatives.unionByName(members)
        .withColumn(
            "slice",
            F.explode(slice_ids.otherwise(F.array(_node_hash_bucket("slices")))),
        )
        .select(
            F.struct("family", "slice").alias("tile"),
            "node",
            F.col("node").alias("root"),
        )
        .withColumns({"is_row": F.lit(True), "is_column": F.lit(True)})
    )


def _find_unresolved_members(
    members: DataFrame, families: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return members of cells that still span multiple components, pooled by the cell's family."""
    with_roots = members.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    unresolved_cells = (
        with_roots.groupBy("cell")
        .agg((F.min("root") != F.max("root")).alias("is_mixed"))
        .filter("is_mixed")
        .join(families.select(F.col("node").alias("cell"), "family"), "cell", "left")
        .select("cell", F.coalesce("family", "cell").alias("pool"))
    )
    return (
        null_safe_join(with_roots, unresolved_cells, ["cell"])
        .groupBy("pool", "node", "size", "root")
        .agg(F.bool_or("probes").alias("probes"), F.bool_or("listed").alias("listed"))
    )


def _build_remaining_tiles(unresolved: DataFrame, slice_elements: int) -> DataFrame:
    """Build tiles for all candidate pairs in a pool except those within its largest component.

    The tiles form two grids. The first has the probes outside the largest component as rows. The
    second has the probes inside it as rows and the non-probe members outside it as columns.
    """
    largest_components = (
        unresolved.groupBy("pool", "root")
        .count()
        .groupBy("pool")
        .agg(F.max(F.struct("count", "root"))["root"].alias("main_root"))
    )
    is_outside = F.col("root") != F.col("main_root")
    is_probe = F.col("probes")
    is_col = F.when(F.col("first"), F.col("listed") | ~is_outside).otherwise(
        is_outside & ~is_probe
    )
    grid_members = materialize(
        null_safe_join(unresolved, largest_components, ["pool"])
        .withColumn("first", F.explode(F.lit([True, False])))
        .withColumns(
            {"is_row": is_probe & (is_outside == F.col("first")), "is_column": is_col}
        )
        .filter("is_row OR is_column"),
        "grids",
    )
    grids = grid_members.groupBy("pool", "first").agg(
        _slices(F.col("is_row"), slice_elements).alias("rows"),
        _slices(F.col("is_column"), slice_elements).alias("columns"),
    )

    rows = F.col("rows")
    columns = F.col("columns")
    empty_array = F.array().cast("array<long>")
    row_tiles = F.sequence(
        _node_hash_bucket("rows") * columns,
        (_node_hash_bucket("rows") + 1) * columns - 1,
    )
    column_tiles = F.sequence(_node_hash_bucket("columns"), rows * columns - 1, columns)
    tile_ids = F.array_union(
        F.when(F.col("is_row"), row_tiles).otherwise(empty_array),
        F.when(F.col("is_column"), column_tiles).otherwise(empty_array),
    )
    return (
        null_safe_join(
            grid_members, grids.filter((rows > 0) & (columns > 0)), ["pool", "first"]
        )
        .withColumn("place", F.explode(tile_ids))
        .withColumn("tile", F.struct("pool", "first", "place"))
    )


def _verify_candidates(tiles: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return a spanning forest of each tile's row-column matches as ``(node, root)`` edges."""

    @F.arrow_udf("array<struct<node: long, root: long>>")
    def build_spanning_forests(batch: pa.Array) -> pa.Array:
        forests = [_find_spanning_edges(tile.values, percent) for tile in batch]
        return pa.array(
            forests, pa.list_(pa.struct({"node": pa.int64(), "root": pa.int64()}))
        )

    return (
        tiles.join(sets.select("node", "elements"), "node")
        .repartition("tile")
        .groupBy("tile")
        .agg(
            F.collect_list(F.struct("root", "is_row", "is_column", "elements")).alias(
                "members"
            )
        )
        .select(F.inline(build_spanning_forests("members")))
    )


def _find_spanning_edges(
    members: pa.StructArray, percent: int
) -> list[tuple[int, int]]:
    """Return edges that merge similar rows and columns, skipping already connected pairs."""
    *fields, elements = members.flatten()
    initial_roots, is_row, is_col = (
        field.to_numpy(zero_copy_only=False) for field in fields
    )
    sizes, bitmaps = _build_bitmaps(elements)
    roots = initial_roots.copy()
    for row in np.flatnonzero(is_row):
        candidates = np.flatnonzero(is_col & (roots != roots[row]))
        overlap = np.bitwise_count(bitmaps[candidates] & bitmaps[row]).sum(
            axis=1, dtype=np.int64
        )
        matches = candidates[
            100 * overlap >= percent * (sizes[row] + sizes[candidates] - overlap)
        ]
        if len(matches):
            roots_to_merge = np.append(roots[matches], roots[row])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    changed = roots != initial_roots
    return list(
        set(zip(initial_roots[changed].tolist(), roots[changed].tolist(), strict=True))
    )


def _build_bitmaps(elements: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's size and its bitmap over the elements that occur in multiple sets."""
    sizes = pc.binary_length(elements).to_numpy().astype(np.int64) // 8
    _, element_ids, counts = np.unique(
        unpack_binary_column(elements, np.uint64),
        return_inverse=True,
        return_counts=True,
    )
    is_shared = (counts > 1)[element_ids]
    bit_idx = (np.cumsum(counts > 1) - 1)[element_ids[is_shared]].astype(np.uint64)
    set_idx = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    bitmaps = np.zeros((len(sizes), np.count_nonzero(counts > 1) // 64 + 1), np.uint64)
    np.add.at(bitmaps, (set_idx, bit_idx // 64), 1 << bit_idx % 64)
    return sizes, bitmaps
