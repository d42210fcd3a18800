"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from subsight.llm import pigeonhole
from subsight.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from subsight.llm.queries import near_duplicate_classes
from tests.llm.corpus import (
    documents,
    edited,
    sort_rows,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def brute_force_clusters(rows, width=5, percent=80):
    def extract_shingles(text):
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - width + 1, 1)) if words else []
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = [extract_shingles(text) for _, text, _ in rows]
    labels = list(range(len(rows)))
    for left, right in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingle_sets[left]), len(shingle_sets[right])))
        if (
            min_size
            and 100 * min_size >= percent * max_size
            and labels[left] != labels[right]
        ):
            overlap = len(shingle_sets[left] & shingle_sets[right])
            if 100 * overlap >= percent * (min_size + max_size - overlap):
                labels = [
                    labels[left] if label == labels[right] else label
                    for label in labels
                ]
    min_id_by_label = {}
    for label, (doc_id, _, _) in zip(labels, rows, strict=True):
        if doc_id is not None:
            min_id_by_label[label] = min(min_id_by_label.get(label, doc_id), doc_id)
    return sort_rows(
        (rows[i][0], len(shingle_sets[i]), min_id_by_label.get(labels[i]))
        for i in range(len(rows))
    )


def families(seed):
    """Generate near-duplicates around the threshold: a large cluster, a chain and boilerplate."""
    rng = random.Random(seed)
    base_text = generate_text(rng, 120)
    boilerplate = generate_text(rng, 60)
    texts = [edited(rng, base_text, rng.randrange(5)) for _ in range(150)]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randrange(1, 16))}" for _ in range(80)
    ]
    texts.append(generate_text(rng, 100))
    for _ in range(25):
        texts.append(edited(rng, texts[-1], 2))
    words = generate_text(rng, 900).split(" ")
    texts += [
        " ".join(words[:size])
        for size in (5, 8, 9, 12, 14, 20, 24, 300, 370, 470, 590, 900)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(1, 40))) for _ in range(120)]
    rng.shuffle(texts)
    return make_document_rows(texts)


def test_sample_corpus_clusters_match_brute_force(spark, sample_dir, sample_rows):
    actual = sort_rows(near_duplicate_classes(spark, sample_dir).collect())
    assert actual == brute_force_clusters(sample_rows)
    assert sum(doc_id != component for doc_id, _, component in actual) > 50


@pytest.mark.parametrize(
    ("width", "percent", "slice_elements"), [(5, 80, 2000), (3, 55, 2**17)]
)
def test_clusters_match_brute_force_regardless_of_slice_size(
    spark, width, percent, slice_elements
):
    rows = families(seed=percent)
    actual = cluster_near_duplicates(
        documents(spark, rows), width, percent, slice_elements
    )
    assert sort_rows(actual.collect()) == brute_force_clusters(rows, width, percent)


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    rows = [
        *make_edge_case_rows(),
        (20, "a b c d e f g h", "web"),
        (21, "A  B c d e f g h\ti", "web"),
        (22, "ONE", "web"),
        (23, "É", "web"),
        (24, "é", "web"),
        (None, "É", "web"),
    ]
    actual = sort_rows(cluster_near_duplicates(documents(spark, rows)).collect())
    assert actual == brute_force_clusters(rows)
    assert {(21, 5, 20), (22, 1, 4), (24, 1, 24), (2, 0, 2), (None, 1, 23)} <= set(
        actual
    )


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    docs = documents(spark, make_edge_case_rows())
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sort_rows(deduplicated_df.collect()) == sort_rows(
        docs.distinct().filter("NOT doc_id <=> 7").collect()
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


@settings(max_examples=400, deadline=None)
@given(
    st.integers(1, 400), st.integers(30, 100), st.floats(0, 1), st.integers(0, 2**32)
)
def test_sets_at_threshold_share_signature_regardless_of_costs(
    overlap, percent, split_ratio, seed
):
    rng = np.random.default_rng(seed)
    num_unshared = overlap * 100 // percent - overlap
    elements = rng.integers(0, 2**64, overlap + num_unshared, np.uint64)
    num_left_only = round(split_ratio * num_unshared)
    smaller, larger = sorted(
        (elements[: num_left_only + overlap], elements[num_left_only:]), key=len
    )
    indexed = np.unique(pigeonhole.index_signatures(smaller, percent))
    # Make the indexed set's posting lists expensive so probe allocation avoids them where possible.
    costs = pigeonhole.PostingListLengths(
        indexed, rng.integers(100, 1000, len(indexed))
    )
    for size_limit in (len(smaller), 2 * len(larger)):
        assert np.isin(
            pigeonhole.probe_signatures(larger, percent, costs, size_limit), indexed
        ).any()


def test_prefers_deletion_neighborhood_over_long_posting_list():
    weights = pigeonhole.allocate_probe_weights(
        np.array([1, 900, 1]), np.array([6, 900, 4]), total=3
    )
    assert weights.tolist() == [1, 0, 2]
