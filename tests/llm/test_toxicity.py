"""Test block-max search against dense dot products and toxicity scores against held-out labels."""

import random

import numpy as np
import pytest

from subsight.llm.block_max import BlockMaxIndex, SparseVector
from subsight.llm.queries import read_table, toxicity_scores
from subsight.llm.toxicity import ToxicitySettings, score_toxicity
from subsight.llm.voting import Example, KnnClassifier
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, generate_text

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic placeholders for toxic terms.
TOXIC_WORDS = ["grumpf", "snarg", "blötch", "wibbet"]


def test_block_max_search_is_exact():
    rng = np.random.default_rng(1)
    dense = rng.integers(1, 4, (900, 40)) * (
        rng.random((900, 40)) < 1 / np.arange(2, 42)
    )
    dense = dense[dense.any(axis=1)]
    dense = dense / np.linalg.norm(dense, axis=1, keepdims=True)
    vectors = [SparseVector(np.flatnonzero(row), row[row > 0]) for row in dense]
    multiplicities = rng.integers(1, 4, len(vectors))
    index = BlockMaxIndex(vectors, multiplicities, terms=40, block_size=8)
    for query, k in zip(range(200), rng.integers(1, 60, 200), strict=True):
        similarities = dense @ dense[query]
        kth_score = np.sort(np.repeat(similarities, multiplicities))[-k]
        neighbors, scores = index.nearest(vectors[query], k)
        assert set(neighbors) == set(
            np.flatnonzero((similarities >= kth_score - 1e-12) & (similarities > 0))
        )
        assert scores == pytest.approx(sorted(similarities[neighbors], reverse=True))


def test_tied_neighbors_are_weighted_equally():
    examples = [Example(n, label=int(n < 50), bag=(n // 50,)) for n in range(100)]
    score, evidence = KnnClassifier(examples, np.array([2.0, 2.0]), k=5).score(
        (0, 1), evidence=2
    )
    assert score == pytest.approx(0.5)
    assert [(neighbor.doc_id, neighbor.toxic) for neighbor in evidence] == [
        (0, 1),
        (50, 0),
    ]


def test_held_out_scores_meet_recall_precision_and_calibration_targets(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    scored_df = toxicity_scores(spark, data_dir).where("held_out")
    predictions = scored_df.join(
        read_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    true_positives = (predictions.predicted & predictions.toxic).sum()
    assert true_positives / predictions.toxic.sum() >= 0.85
    assert true_positives / predictions.predicted.sum() >= 0.9
    assert predictions.score.mean() == pytest.approx(predictions.toxic.mean(), abs=0.02)


def test_scores_edge_case_rows_by_text_with_evidence(spark):
    rng = random.Random(2)
    label_rows = [(100 + n, int(n % 4 == 0)) for n in range(400)]
    rows = [
        (
            doc_id,
            f"{generate_text(rng, 30)} {' '.join(rng.sample(TOXIC_WORDS, 2 * toxic))}",
            "web",
        )
        for doc_id, toxic in label_rows
    ]
    rows += [
        *make_edge_case_rows(),
        (50, generate_text(rng, 30_000) + " SNARG, Blötch!", None),
    ]
    labels_df = spark.createDataFrame(
        [*label_rows, (100, 1), (1, 0), (2, None), (None, 1)], LABEL_SCHEMA
    )
    scored_df = score_toxicity(
        documents(spark, rows), labels_df, ToxicitySettings(max_examples=300)
    )
    scored_rows = scored_df.collect()
    assert sort_rows((row.doc_id,) for row in scored_rows) == sort_rows(
        row[:1] for row in rows
    )
    toxic = {doc_id for doc_id, label in label_rows if label}
    assert {row.doc_id for row in scored_rows if row.score >= 0.5} == toxic | {50}
    rows_by_id = {row.doc_id: row for row in scored_rows}
    assert rows_by_id[1].score == rows_by_id[2].score == rows_by_id[4].score
    assert {neighbor.doc_id for neighbor in rows_by_id[50].evidence} <= toxic


def test_detects_unseen_toxic_word_variants_by_stem(spark):
    rng = random.Random(3)
    label_rows = [(n, int(n % 4 == 0)) for n in range(400)]
    # Each toxic training document uses unique variants of the same synthetic stem.
    rows = [
        (n, generate_text(rng, 30) + f" grumpfel{n}a grumpfel{n}b" * toxic, "web")
        for n, toxic in label_rows
    ]
    rows += [(500, "Grumpfelig, grumpfelst!", "web"), (501, "one grumpfelchen", "web")]
    rows += [(502, "another grumpfelchen", "web")]
    scored_df = score_toxicity(
        documents(spark, rows), spark.createDataFrame(label_rows, LABEL_SCHEMA)
    )
    assert [
        row.doc_id
        for row in scored_df.where("doc_id >= 500 AND score >= 0.5").collect()
    ] == [500]


@pytest.mark.parametrize("labels", [[], [(6, 0), (9, 0)]])
def test_scores_are_low_without_toxic_examples(spark, labels):
    labels = spark.createDataFrame(labels, LABEL_SCHEMA)
    scored_df = score_toxicity(documents(spark, make_edge_case_rows()), labels)
    assert scored_df.where("score BETWEEN 0 AND 0.1").count() == len(
        make_edge_case_rows()
    )
    assert score_toxicity(documents(spark, []), labels).isEmpty()
