"""Executor-side linear algebra for Markov chains and their matrix tiles.

Let Q be the transition matrix over the start, channel and conversion states. Entry (i, j) of the
fundamental matrix N = (I - Q)^-1 is the expected number of visits to j on a walk from i (Kemeny and
Snell, "Finite Markov Chains", 1960). A walk ends at conversion, so the expected number of visits to
that state equals the conversion probability.

This module is pickled by value for the workers, so it must not import the rest of the package.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# State indices. Channels come last; the lost (non-conversion) state needs no row or column.
START = 0
CONVERSION = 1
FIRST_CHANNEL = 2

# Values extracted from N for each channel c: N[start, c], N[c, c], N[c, conversion], the sum of
# row c over all channels, and N[start, conversion].
VISIT_FIELDS = (
    "from_start",
    "from_itself",
    "to_conversion",
    "to_channels",
    "overall_conversion",
)

# One square tile of a chain's matrix, which has ``tiles`` per side. ``cells`` holds packed doubles.
TILE_SCHEMA = "chain long, tiles long, row long, column long, cells binary"

# Number of states eliminated per step when inverting a full matrix.
_PANEL_SIZE = 256


def solve_chains(chains: pa.Array) -> pa.Array:
    """Compute the per-channel ``VISIT_FIELDS`` from each chain's edge list.

    An edge is (from_channel, to_channel, weight, is_lost). A null ``from_channel`` is the start
    state, and a null ``to_channel`` is the end of the journey.
    """
    source, target, weight, is_lost = chains.flatten().flatten()
    # Index channels in name order so floating-point rounding does not depend on edge order.
    names = target.unique().drop_null().sort()
    states = np.array(
        [
            _to_state_indices(source, names, START),
            _to_state_indices(target, names, CONVERSION),
        ]
    )
    weight = weight.to_numpy()
    non_lost_weight = np.where(is_lost, 0, weight)

    channels, visit_stats = [], []
    for start, end in pairwise([0, *np.cumsum(chains.value_lengths().to_numpy())]):
        chain_states = np.union1d(states[:, start:end], [START, CONVERSION])
        rows, columns = np.searchsorted(chain_states, states[:, start:end])
        outgoing_weight = np.bincount(rows, weight[start:end])
        matrix = np.identity(len(chain_states))
        np.subtract.at(
            matrix, (rows, columns), non_lost_weight[start:end] / outgoing_weight[rows]
        )
        channels.append(chain_states[FIRST_CHANNEL:] - FIRST_CHANNEL)
        visit_stats.append(_extract_visit_fields(_invert_in_place(matrix)))

    channel_stats = pa.StructArray.from_arrays(
        [names.take(np.concatenate(channels)), *np.concatenate(visit_stats, axis=1)],
        ["channel", *VISIT_FIELDS],
    )
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, channels)]), channel_stats)


def fill_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build dense tiles of I - Q from ``size`` and ``entries`` (row-major index, probability)."""
    for tile in _iter_records(batches):
        cells = np.identity(tile["size"].as_py()) * (tile["row"] == tile["column"])
        if tile["entries"].is_valid:
            cell_index, probability = tile["entries"].values.flatten()
            cells.flat[cell_index.to_numpy()] -= probability.to_numpy()
        yield _matrix_to_tile(tile, cells)


def eliminate_tiles(
    batches: Iterable[pa.RecordBatch], pivot: int
) -> Iterator[pa.RecordBatch]:
    """Run one Gauss-Jordan elimination step on blocks of tiles.

    Each block must arrive in row-major order, with the pivot row and pivot column first. Only its
    part of the pivot row is kept in memory. Tiles replicated from other blocks (``borrowed``) are
    not emitted.
    """
    for tile in _iter_records(batches):
        row = tile["row"].as_py()
        column = tile["column"].as_py()
        cells = _tile_to_matrix(tile)
        # The pivot column is overwritten by the matching column of the inverse.
        if row == column == pivot:
            pivot_row = {pivot: np.linalg.inv(cells)}
        elif row == pivot:
            pivot_row[column] = pivot_row[pivot] @ cells
        elif column == pivot:
            left, cells = cells, 0
        if not tile["borrowed"].as_py():
            right = pivot_row[column]
            yield _matrix_to_tile(tile, right if row == pivot else cells - left @ right)


def read_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-``state`` partial sums of the first four ``VISIT_FIELDS`` for each tile of N."""
    for tile in _iter_records(batches):
        visits = _tile_to_matrix(tile)
        size = len(visits)
        sources, targets = (
            tile[dim].as_py() * size + np.arange(size) for dim in ("row", "column")
        )
        # Entries in the start row are keyed by target state; all other rows by source state.
        visit_stats = np.zeros((4, 2 * size))
        visit_stats[0, :size] = visits[sources == START].sum(axis=0)
        visit_stats[1:, size:] = (
            visits.diagonal() * (sources == targets),
            visits[:, targets == CONVERSION].sum(axis=1),
            visits.sum(axis=1, where=targets >= FIRST_CHANNEL),
        )
        yield pa.record_batch(
            [
                pa.repeat(tile["chain"], 2 * size),
                np.concatenate([targets, sources]),
                *visit_stats,
            ],
            ["chain", "state", *VISIT_FIELDS[:4]],
        )


def _invert_in_place(matrix: np.ndarray) -> np.ndarray:
    """Invert by block Gauss-Jordan elimination; ``np.linalg.inv`` needs three extra matrices."""
    panels = [
        slice(start, start + _PANEL_SIZE)
        for start in range(0, len(matrix), _PANEL_SIZE)
    ]
    for pivot in panels:
        pivot_inverse = np.linalg.inv(matrix[pivot, pivot])
        matrix[pivot] = pivot_inverse @ matrix[pivot]
        matrix[pivot, pivot] = pivot_inverse
        for rows in panels:
            if rows != pivot:
                update = matrix[rows, pivot] @ matrix[pivot]
                matrix[rows, pivot] = 0
                matrix[rows] -= update
    return matrix


def _to_state_indices(
    channels: pa.Array, names: pa.Array, null_state: int
) -> np.ndarray:
    return (
        pc.add(pc.index_in(channels, names), FIRST_CHANNEL)
        .fill_null(null_state)
        .to_numpy()
    )


def _extract_visit_fields(visits: np.ndarray) -> np.ndarray:
    channel_visits = visits[FIRST_CHANNEL:, FIRST_CHANNEL:]
    return np.array(
        [
            visits[START, FIRST_CHANNEL:],
            channel_visits.diagonal(),
            visits[FIRST_CHANNEL:, CONVERSION],
            channel_visits.sum(axis=1),
            np.full(len(channel_visits), visits[START, CONVERSION]),
        ]
    )


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _tile_to_matrix(tile: pa.StructScalar) -> np.ndarray:
    cells = np.frombuffer(tile["cells"].as_buffer())
    return cells.reshape(math.isqrt(len(cells)), -1)


def _matrix_to_tile(tile: pa.StructScalar, cells: np.ndarray) -> pa.RecordBatch:
    metadata = {
        name: [tile[name].as_py()] for name in ("chain", "tiles", "row", "column")
    }
    return pa.record_batch({**metadata, "cells": [cells.tobytes()]})
