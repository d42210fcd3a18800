"""Approximate nearest neighbor search by inner product over one-bit quantized vectors.

The index is a table of bounded-size blocks. Queries are also partitioned into blocks, and each task
searches one query block against one index block.

The index is searched in batches of increasing size (*waves*). A query's k-th best score so far is
its pruning threshold (``floor``) for the next wave, where tasks only emit vectors that beat it. As
a result, the number of rows merged per query grows logarithmically with index size, and
progressively fewer vectors need exact scoring.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subsight.llm import bit_codes
from subsight.llm.arrays import unpack_binary_column
from subsight.llm.columns import compute_num_partitions
from subsight.sources.scratch import keep, materialize, scratch_scope

_BLOCK_FIELDS = ("vec_ids", "vectors", *bit_codes.QuantizedVectors._fields)
_SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """A ``table`` of packed ids, vectors and codes, with one row per ``dimensions`` and block.

    Vectors are stored as ``component_type``: float32 for single-precision input, otherwise float64.
    """

    table: DataFrame
    blocks: int
    seed: int
    component_type: type


def build_index(
    vectors: DataFrame, seed: int = 0, block_values: int = 2**20
) -> VectorIndex:
    """Index rows of ``vec_id`` and ``embedding`` in blocks of about ``block_values`` components.

    Rows are skipped if the id or vector is null, or if the vector is empty, all zeros, or has a
    null or non-finite component. Duplicate rows are indexed once.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    num_blocks = _compute_num_blocks(valid_vectors, block_values)
    is_float32 = dict(valid_vectors.dtypes)["embedding"] == "array<float>"
    component_type = np.float32 if is_float32 else np.float64

    def encode_block(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        ids, matrix = _extract_ids_and_vectors(rows.sort_by("vec_id"))
        codes = bit_codes.encode(
            matrix, bit_codes.random_rotation(matrix.shape[1], seed)
        )
        packed = [
            [part.tobytes()] for part in (ids, matrix.astype(component_type), *codes)
        ]
        key_columns = [pa.array([part]) for part in key]
        return pa.table(
            [*key_columns, *packed], ["dimensions", "block", *_BLOCK_FIELDS]
        )

    schema = ", ".join(
        ["dimensions int, block int", *[f"{name} binary" for name in _BLOCK_FIELDS]]
    )
    table = (
        valid_vectors.distinct()
        .withColumn("block", _assign_block_id(num_blocks))
        .groupBy("dimensions", "block")
        .applyInArrow(encode_block, schema)
    )
    return VectorIndex(
        materialize(table, "vector-index"), num_blocks, seed, component_type
    )


def find_nearest_neighbors(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    confidence: float = 2.5,
    block_values: int = 2**17,
    wave_growth: int = 16,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbors.

    The output has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. The score is the
    exact inner product in double precision; ties go to the smaller id. A true neighbor is missed
    only if its score is underestimated by more than ``confidence`` standard errors. Each wave grows
    the searched portion of the index by a factor of ``wave_growth``.

    Queries have the same schema and validity rules as indexed rows. Each query is compared with
    vectors of the same dimension and a different id; if there are fewer than ``k``, all are
    returned. An id with multiple vectors gets its highest score. Empty input produces no rows.
    """
    if k < 1 or wave_growth < 2:
        raise ValueError("k must be positive, and wave_growth at least 2")
    spark = queries.sparkSession
    valid_queries = _filter_valid_vectors(queries)
    num_query_blocks = _compute_num_blocks(valid_queries, block_values)
    seed = index.seed
    component_type = index.component_type

    def search(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
        return _search_tile(
            query_block, index_block, component_type, seed, k, confidence
        )

    def explode_range(first: int, last: int) -> Column:
        return F.explode(F.sequence(F.lit(first), F.lit(last)))

    tile_keys = ["dimensions", "query_block", "block"]
    bucketed_queries = valid_queries.distinct().withColumn(
        "query_block", _assign_block_id(num_query_blocks)
    )
    replicated_index = index.table.withColumn(
        "query_block", explode_range(0, num_query_blocks - 1)
    )
    # limit(0) tells the optimizer that the first wave has no thresholds to join.
    top_k = spark.createDataFrame([], f"{_SEARCH_RESULT_SCHEMA}, rank int").limit(0)
    with scratch_scope(spark):
        for block_range in _iter_block_ranges(index.blocks, wave_growth):
            thresholds = top_k.filter(F.col("rank") == k).selectExpr(
                "query_id AS vec_id", "score AS floor", "vec_id AS floor_id"
            )
            candidates = (
                bucketed_queries.join(thresholds, "vec_id", "left")
                .withColumn("block", explode_range(*block_range))
                .groupBy(*tile_keys)
                .cogroup(
                    replicated_index.filter(
                        F.col("block").between(*block_range)
                    ).groupBy(*tile_keys)
                )
                .applyInArrow(search, _SEARCH_RESULT_SCHEMA)
            )
            top_k = materialize(
                _best_of(candidates.unionByName(top_k.drop("rank")), k), "neighbors"
            )
        return keep(top_k)


def _iter_block_ranges(
    num_blocks: int, growth_factor: int
) -> Iterator[tuple[int, int]]:
    """Yield the inclusive block range for each wave."""
    start, stop = 0, growth_factor
    while start < num_blocks:
        yield start, min(stop, num_blocks) - 1
        start, stop = stop, stop * growth_factor


def _best_of(found: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return vectors.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero).select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.size("embedding").alias("dimensions"),
    )


def _compute_num_blocks(vectors: DataFrame, block_values: int) -> int:
    (total_components,) = vectors.agg(F.sum("dimensions")).first()
    return compute_num_partitions(total_components, block_values)


def _assign_block_id(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(num_blocks)).cast("int")


def _extract_ids_and_vectors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = rows["embedding"].combine_chunks().flatten().to_numpy()
    return rows["vec_id"].to_numpy(), values.astype(np.float64).reshape(
        rows.num_rows, -1
    )


def _search_tile(
    query_block: pa.Table,
    index_block: pa.Table,
    component_type: type,
    seed: int,
    k: int,
    confidence: float,
) -> pa.Table:
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    if not query_block.num_rows or not index_block.num_rows:
        return schema.empty_table()
    query_ids, queries = _extract_ids_and_vectors(query_block)
    thresholds = query_block["floor"].fill_null(-np.inf).to_numpy()
    threshold_ids = query_block["floor_id"].fill_null(0).to_numpy()
    ids = unpack_binary_column(index_block["vec_ids"], np.int64)
    codes = bit_codes.QuantizedVectors(
        unpack_binary_column(index_block["centroid"], np.float64),
        unpack_binary_column(index_block["bits"], np.uint8).reshape(len(ids), -1),
        unpack_binary_column(index_block["scale"], np.float64),
        unpack_binary_column(index_block["error"], np.float64),
    )
    vectors = (
        unpack_binary_column(index_block["vectors"], component_type)
        .astype(np.float64)
        .reshape(len(ids), -1)
    )
    rotation = bit_codes.random_rotation(queries.shape[1], seed)
    # An id can have multiple vectors, so fetch enough to cover k distinct ids besides the query's.
    num_candidates = int(
        np.sort(np.unique(ids, return_counts=True)[1])[-(k + 1) :].sum()
    )
    candidates = bit_codes.search_top_k(
        codes, vectors, queries, thresholds, rotation, num_candidates, confidence
    )
    rows, scores = (np.concatenate(part) for part in zip(*candidates, strict=True))
    query_idx = np.repeat(np.arange(len(queries)), len(rows) // len(queries))
    candidate_ids = ids[rows]
    beats_threshold = np.where(
        scores == thresholds[query_idx],
        candidate_ids < threshold_ids[query_idx],
        scores > thresholds[query_idx],
    )
    table = pa.table([query_ids[query_idx], candidate_ids, scores], schema=schema)
    return table.filter(beats_threshold & (candidate_ids != query_ids[query_idx]))
