"""Compute exact expected visit counts for one Markov chain per group.

Almost every chain has at most a few hundred channels and is solved in a single task from its
aggregated edges. A chain with more than ``spark.subsight.statesPerTask`` states is never collected
into one task: its matrix is split into square tiles and inverted by block Gauss-Jordan elimination,
with one distributed step per diagonal tile. I - Q is an M-matrix, so no pivoting is required.

Each task updates one block of tiles, streaming them one at a time, so its memory usage is
independent of the chain size. Large chains are processed in batches just big enough to occupy all
cores, so scratch space usage is independent of the number of chains.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subsight.functions.logic import sum_columns
from subsight.operators.attribution import chain_math
from subsight.operators.attribution.chain_math import (
    CONVERSION,
    FIRST_CHANNEL,
    START,
    VISIT_FIELDS,
)
from subsight.operators.core.joins import null_safe_join
from subsight.session import overridden
from subsight.sources.scratch import materialize, release, replace_materialized

STATES_SETTING = "spark.subsight.statesPerTask"
# Solving a chain needs little memory beyond its matrix, which is 134 MB at this size.
DEFAULT_STATES_PER_TASK = 4096
# Each tile is stored as a single row, so cap it at 8 MB regardless of task capacity.
_LARGEST_TILE = 1024
# Tiles per block side. Including copies from the pivot row and column, a task receives 16 tiles.
_BLOCK_SIDE = 3
# Parquet and Arrow buffer hundreds or thousands of rows, which would take gigabytes for tiles.
_SINGLE_TILE_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
    "spark.sql.parquet.columnarReaderBatchSize": "1",
    "parquet.block.size": str(2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    # Disable features that would only create extra copies of the cell data.
    "spark.sql.parquet.compression.codec": "uncompressed",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled#cells": "false",
}

cloudpickle.register_pickle_by_value(chain_math)


def compute_expected_visits(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute ``VISIT_FIELDS`` per group and ``channel`` from ``build_markov_transitions`` output.

    ``edges`` is read more than once, so it should be derived from a materialized step table.
    """
    max_states = int(
        edges.sparkSession.conf.get(STATES_SETTING, str(DEFAULT_STATES_PER_TASK))
    )
    (total_channels,) = edges.agg(F.approx_count_distinct("to_channel")).first()
    if total_channels + FIRST_CHANNEL <= max_states:
        return _solve_in_tasks(edges, group_keys)

    large_chains = materialize(
        _find_large_chains(edges, group_keys, max_states), "wide-chains"
    )
    small_chain_visits = _solve_in_tasks(
        null_safe_join(edges, large_chains, group_keys, "left_anti"), group_keys
    )
    if large_chains.isEmpty():
        return small_chain_visits
    return small_chain_visits.unionByName(
        _solve_in_tiles(edges, large_chains, group_keys)
    )


def _is_lost() -> Column:
    return F.col("to_kind") == "lost"


def _solve_in_tasks(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    fields_ddl = ", ".join(f"{name}: double" for name in VISIT_FIELDS)
    solve_udf = F.arrow_udf(
        chain_math.solve_chains, f"array<struct<channel: string, {fields_ddl}>>"
    )
    edge = F.struct("from_channel", "to_channel", "weight", _is_lost().alias("is_lost"))
    chains = edges.groupBy(*group_keys).agg(F.collect_list(edge).alias("chain"))
    return chains.select(*group_keys, F.inline(solve_udf("chain")))


def _find_large_chains(
    edges: DataFrame, group_keys: Sequence[str], max_states: int
) -> DataFrame:
    """Return the chains exceeding ``max_states``, with their ``tiles`` per side and tile ``size``.

    Blocks are numbered consecutively across chains; the ``chain`` ID is its first block's index.
    """
    num_cores = edges.sparkSession.sparkContext.defaultParallelism
    return (
        edges.groupBy(*group_keys)
        .agg((F.count_distinct("to_channel") + FIRST_CHANNEL).alias("states"))
        .filter(F.col("states") > max_states)
        .withColumn(
            "tiles", F.ceil(F.col("states") / min(max_states // 2, _LARGEST_TILE))
        )
        .withColumn("size", F.ceil(F.col("states") / F.col("tiles")))
        .withColumn("blocks", _blocks_per_side() * _blocks_per_side())
        .withColumn(
            "chain", F.sum("blocks").over(Window.orderBy(*group_keys)) - F.col("blocks")
        )
        .withColumn("wave", F.floor(F.col("chain") / num_cores))
    )


def _blocks_per_side() -> Column:
    return F.ceil(F.col("tiles") / _BLOCK_SIDE)


def _solve_in_tiles(
    edges: DataFrame, large_chains: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    edges = null_safe_join(
        edges.filter(~_is_lost()),
        large_chains.select(*group_keys, "chain", "size"),
        group_keys,
    )
    channel_window = Window.partitionBy("chain").orderBy("channel")
    states = materialize(
        edges.filter(F.col("to_channel").isNotNull())
        .select(*group_keys, "chain", F.col("to_channel").alias("channel"))
        .distinct()
        .withColumn("state", F.row_number().over(channel_window) - 1 + FIRST_CHANNEL),
        "states",
    )
    sparse_tiles = materialize(
        _split_into_tiles(
            edges, states.drop(*group_keys), large_chains.drop(*group_keys)
        ),
        "entries",
    )
    batches = (
        large_chains.groupBy("wave").agg(F.max("tiles"), F.sum("blocks")).collect()
    )
    with overridden(edges.sparkSession, _SINGLE_TILE_BATCH_CONF):
        batch_results = [
            _solve_chain_batch(
                sparse_tiles.filter(F.col("wave") == batch_id), num_pivots, num_blocks
            )
            for batch_id, num_pivots, num_blocks in batches
        ]
    release(sparse_tiles)

    state_visits = reduce(DataFrame.unionByName, batch_results)
    overall_conversion = state_visits.filter(F.col("state") == CONVERSION).select(
        "chain", F.col("from_start").alias("overall_conversion")
    )
    channel_visits = states.join(state_visits, ["chain", "state"])
    return channel_visits.join(overall_conversion, "chain").select(
        *group_keys, "channel", *VISIT_FIELDS
    )


def _split_into_tiles(
    edges: DataFrame, states: DataFrame, large_chains: DataFrame
) -> DataFrame:
    """Split each chain's Q matrix into ``entries`` per tile ``row`` and ``column`` (null if empty)."""
    for endpoint in ("from", "to"):
        state_lookup = states.withColumnsRenamed(
            {"channel": f"{endpoint}_channel", "state": f"{endpoint}_state"}
        )
        edges = null_safe_join(
            edges, state_lookup, ["chain", f"{endpoint}_channel"], "left"
        )
    from_state = F.coalesce("from_state", F.lit(START))
    to_state = F.coalesce("to_state", F.lit(CONVERSION))
    tile_size = F.col("size")
    cell_index = from_state % tile_size * tile_size + to_state % tile_size
    entries = edges.groupBy(
        "chain",
        F.floor(from_state / tile_size).alias("row"),
        F.floor(to_state / tile_size).alias("column"),
    ).agg(
        F.collect_list(F.struct(cell_index.alias("cell"), "probability")).alias(
            "entries"
        )
    )

    tile_index = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    grid = large_chains.withColumn("row", tile_index).withColumn("column", tile_index)
    return grid.join(entries, ["chain", "row", "column"], "left")


def _solve_chain_batch(
    sparse_tiles: DataFrame, num_pivots: int, num_blocks: int
) -> DataFrame:
    """Invert each chain's identity-padded I - Q and materialize the visits per chain and state."""
    dense_tiles = sparse_tiles.repartition(num_blocks).mapInArrow(
        chain_math.fill_tiles, chain_math.TILE_SCHEMA
    )
    tiles = materialize(dense_tiles, "tiles")
    for pivot in range(num_pivots):
        tiles = replace_materialized(
            tiles, _eliminate_pivot(tiles, pivot, num_blocks), "tiles"
        )
    fields = VISIT_FIELDS[:4]
    fields_ddl = ", ".join(f"{name} double" for name in fields)
    partial_visits = tiles.mapInArrow(
        chain_math.read_tiles, f"chain long, state long, {fields_ddl}"
    )
    return replace_materialized(
        tiles,
        partial_visits.groupBy("chain", "state").agg(*sum_columns(*fields)),
        "visits",
    )


def _eliminate_pivot(tiles: DataFrame, pivot: int, num_blocks: int) -> DataFrame:
    """Run one in-place elimination step. Chains with no pivots left pass through unchanged."""

    def block_index(axis: str) -> Column:
        return F.floor(F.col(axis) / _BLOCK_SIDE)

    def explode_target_blocks(axis: str) -> Column:
        all_blocks = F.sequence(F.lit(0), _blocks_per_side() - 1)
        return F.explode(
            F.when(F.col(axis) == pivot, all_blocks).otherwise(
                F.array(block_index(axis))
            )
        )

    block_row = F.col("block_row")
    block_column = F.col("block_column")
    return (
        tiles.filter(F.col("tiles") > pivot)
        .withColumn("block_row", explode_target_blocks("row"))
        .withColumn("block_column", explode_target_blocks("column"))
        .withColumn(
            "block",
            (F.col("chain") + block_row * _blocks_per_side() + block_column).cast(
                "int"
            ),
        )
        .withColumn(
            "borrowed",
            (block_row != block_index("row")) | (block_column != block_index("column")),
        )
        .repartitionById(num_blocks, "block")
        .sortWithinPartitions(
            "block", F.col("row") != pivot, "row", F.col("column") != pivot
        )
        .mapInArrow(
            partial(chain_math.eliminate_tiles, pivot=pivot), chain_math.TILE_SCHEMA
        )
        .unionByName(tiles.filter(F.col("tiles") <= pivot))
    )
