"""Test vector search against brute force, and score estimates against their error bound."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from subsight.llm import bit_codes, neighbors
from subsight.llm.neighbors import build_index, find_nearest_neighbors
from subsight.llm.queries import nearest_embeddings

SCHEMA = "vec_id long, embedding array<float>, score string, block string"


def vectors(spark, rows):
    return spark.createDataFrame([(*row, "extra", "extra") for row in rows], SCHEMA)


def compute_recall(actual, matrix, query_ids, k):
    """Return recall@k, asserting exact scores and ranks in score order. IDs are row indices."""
    matrix = matrix.astype(np.float32).astype(np.float64)
    hits = 0
    for query_id in query_ids:
        scores = (matrix * matrix[query_id]).sum(axis=1)
        expected_ids = [
            row for row in np.argsort(-scores, kind="stable") if row != query_id
        ][:k]
        query_results = sorted(
            (r for r in actual if r.query_id == query_id),
            key=lambda r: (-r.score, r.vec_id),
        )
        assert [row.rank for row in query_results] == list(range(1, k + 1))
        actual_ids = [row.vec_id for row in query_results]
        assert [row.score for row in query_results] == pytest.approx(
            scores[actual_ids], rel=1e-12
        )
        hits += len(set(actual_ids) & set(expected_ids))
    return hits / (k * len(query_ids))


def test_recall_on_sample_vectors(spark, data_root):
    folder = data_root / "sf0.1"
    table = pq.read_table(folder / "embeddings.parquet").sort_by("vec_id")
    matrix = np.array(table["embedding"].to_pylist())
    actual = nearest_embeddings(spark, str(folder)).collect()
    assert compute_recall(actual, matrix, range(0, len(matrix), 20), 20) >= 0.98


def test_recall_across_blocks_with_clusters_duplicates_and_varying_norms(spark):
    rng = np.random.default_rng(6)
    matrix = rng.normal(size=(8, 100))[rng.integers(8, size=1500)] + rng.normal(
        size=(1500, 100)
    )
    matrix *= rng.lognormal(0, 0.5, (1500, 1))
    matrix[::3] = matrix[0] * 3
    df = vectors(spark, enumerate(matrix.tolist()))
    index = build_index(df, block_values=30_000)
    queries = df.filter("vec_id % 25 = 0")
    actual = find_nearest_neighbors(index, queries, 10, block_values=2000).collect()
    assert index.blocks == 5
    assert compute_recall(actual, matrix, range(0, 1500, 25), 10) >= 0.98


def test_later_search_rounds_prune_candidates_and_break_ties_by_id(spark, monkeypatch):
    matrix = np.random.default_rng(9).normal(size=(2000, 64))
    matrix[::3] = matrix[0]
    candidate_counts = []
    original_best_of = neighbors._best_of

    def spy_best_of(candidates, k):
        candidate_counts.append(candidates.count())
        return original_best_of(candidates, k)

    monkeypatch.setattr(neighbors, "_best_of", spy_best_of)
    df = vectors(spark, enumerate(matrix.tolist()))
    index = build_index(df, block_values=4800)
    actual = find_nearest_neighbors(
        index, df.filter("vec_id % 50 = 0"), 10, wave_growth=3
    ).collect()
    assert (index.blocks, len(candidate_counts)) == (27, 3)
    assert compute_recall(actual, matrix, range(0, 2000, 50), 10) >= 0.98
    assert sorted(row.vec_id for row in actual if row.query_id == 0) == list(
        range(3, 33, 3)
    )
    # Without score thresholds, the last round's 18 blocks would each emit 10 rows for all 40 queries.
    assert candidate_counts[-1] < 4 * 10 * 40


@pytest.mark.parametrize(
    ("component", "stored"), [("float", np.float32), ("double", np.float64)]
)
def test_index_preserves_input_precision(spark, component, stored):
    rows = [(1, [1.0, 0.0]), (2, [0.1, 0.7])]
    df = spark.createDataFrame(rows, f"vec_id long, embedding array<{component}>")
    index = build_index(df)
    assert len(index.table.first().vectors) == np.zeros(4, stored).nbytes
    (nearest,) = find_nearest_neighbors(index, df.filter("vec_id = 1"), 1).collect()
    assert nearest.score == float(stored(0.1))


def test_handles_edge_case_rows_and_tied_scores(spark):
    rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (4, [-1.0, 0.0]),
        (5, None),
        (6, []),
        (7, [0.0, -0.0]),
        (8, [9.0, None]),
        (9, [9.0, float("nan")]),
        (10, [float("-inf"), 1.0]),
        (11, [9.0, 9.0, 9.0]),
        (None, [9.0, 9.0]),
    ]
    df = vectors(spark, rows)
    actual = (
        find_nearest_neighbors(build_index(df), df, 20)
        .orderBy("query_id", "rank")
        .collect()
    )
    assert actual[:3] == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]
    assert [row.query_id for row in actual] == [1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4]
    assert find_nearest_neighbors(build_index(vectors(spark, [])), df, 20).isEmpty()


def test_top_k_returns_distinct_ids_when_ids_have_multiple_vectors(spark):
    rows = [
        (vec_id, [100.0 - vec_id, float(variant)])
        for vec_id in range(30)
        for variant in range(3)
    ]
    index = build_index(vectors(spark, rows))
    actual = find_nearest_neighbors(index, vectors(spark, [(0, [1.0, 0.0])]), 10)
    assert [row.vec_id for row in actual.orderBy("rank").collect()] == list(
        range(1, 11)
    )


def test_estimates_are_unbiased_and_within_error_bound():
    rng = np.random.default_rng(8)
    matrix = rng.normal(1, 1, (5000, 96)) * rng.lognormal(0, 1, (5000, 1))
    query = rng.normal(size=96)
    rotation = bit_codes.random_rotation(96, seed=0)
    codes = bit_codes.encode(matrix, rotation)
    assert codes.bits.shape == (5000, 16)
    signs = 2.0 * np.unpackbits(codes.bits, axis=1) - 1
    estimates = signs @ (query @ rotation) * codes.scale + query @ codes.centroid
    errors = (estimates - matrix @ query) / (codes.error * np.linalg.norm(query))
    assert abs(errors.mean()) < 0.5
    assert np.mean(abs(errors) > 2.5) < 0.03
