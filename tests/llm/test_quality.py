"""Test quality rule metrics against a Python reference and filtering against held-out labels."""

import random
from collections import Counter

import numpy as np

from subsight.llm.isolation_forest import IsolationForest
from subsight.llm.quality import drop_low_quality, evaluate_quality
from subsight.llm.queries import quality_verdicts, read_table
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
LABEL_SCHEMA = "doc_id long, quality int"


def evaluate_base_rules(doc_id, text, _):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + step
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for step in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_sample_corpus_metrics_match_reference(spark, sample_dir, sample_rows):
    quality_df = quality_verdicts(spark, sample_dir)
    expected = sort_rows(evaluate_base_rules(*row) for row in sample_rows)
    assert sort_rows(quality_df.select(*BASE_COLUMNS).collect()) == expected
    assert quality_df.filter("base_failed AND kept").isEmpty()


def test_filters_held_out_documents_by_quality(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, str(data_root / "sf0.1"), n) for n in ("documents", "labels")
    )
    quality_df = evaluate_quality(docs_df, labels_df.filter("doc_id % 2 = 0")).filter(
        "NOT base_failed"
    )
    held_out_df = quality_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    pass_rates = dict(
        held_out_df.selectExpr("quality", "int(kept) k")
        .groupBy("quality")
        .avg("k")
        .collect()
    )
    assert pass_rates[1] >= 0.99
    assert pass_rates[0] <= 0.05


def test_edge_case_rows_fall_back_to_base_rules_without_low_quality_labels(spark):
    rng = random.Random(9)
    repeated_text = generate_text(rng, 15)
    rows = [
        *make_edge_case_rows(),
        (20, f"{repeated_text} {generate_text(rng, 30)} {repeated_text}", "web"),
        (21, f"{repeated_text} {generate_text(rng, 29)} {repeated_text}", "web"),
        (22, "a <b>\n \na <b>\r\na <b>\n \n", "web"),
    ]
    docs_df = documents(spark, rows)
    labels_df = spark.createDataFrame(
        [(6, 1), (6, 1), (7, None), (None, 0), (99, 0), (9, 5)], LABEL_SCHEMA
    )
    expected = sort_rows(evaluate_base_rules(*row) for row in rows)
    assert (
        sort_rows(evaluate_quality(docs_df, labels_df).select(*BASE_COLUMNS).collect())
        == expected
    )
    filtered_df = drop_low_quality(docs_df, labels_df)
    assert filtered_df.columns == docs_df.columns
    assert [row[0] for row in sort_rows(filtered_df.collect())] == [
        5,
        6,
        7,
        8,
        8,
        9,
        9,
        20,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    ).isEmpty()


def test_isolation_forest_flags_outliers_but_not_duplicates():
    inliers = np.random.default_rng(0).normal(size=(2000, 3))
    outliers = np.array([[8.0, 0, 0], [0, -8, 8]])
    forest = IsolationForest.grow(np.vstack([inliers, outliers]), 100, 256, seed=1)
    assert forest.score(outliers).min() > np.quantile(forest.score(inliers), 0.9)
    constant_forest = IsolationForest.grow(np.ones((50, 3)), 10, 256, seed=1)
    assert np.allclose(constant_forest.score(np.ones((2, 3))), 0.5)
