"""Test substring deduplication against a brute-force count of all sliding windows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from subsight.llm.lempel_ziv import ReferenceBlock, find_long_factors
from subsight.llm.queries import repeated_passages
from subsight.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    documents,
    edited,
    sort_rows,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def find_duplicate_positions(sequences, width):
    windows = [
        [tuple(s[i : i + width]) for i in range(len(s) - width + 1)] for s in sequences
    ]
    counts = Counter(
        window for sequence_windows in windows for window in sequence_windows
    )
    return [
        {
            i + step
            for i, window in enumerate(sequence_windows)
            if counts[window] > 1
            for step in range(width)
        }
        for sequence_windows in windows
    ]


def brute_force_substring_dedup(rows, width=35):
    word_lists = [split_words(text) for _, text, _ in rows]
    return sort_rows(
        (
            row[0],
            len(words),
            len(removed),
            " ".join(w for i, w in enumerate(words) if i not in removed),
        )
        for row, words, removed in zip(
            rows, word_lists, find_duplicate_positions(word_lists, width), strict=True
        )
    )


def outcome(deduped_df):
    return sort_rows(
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in deduped_df.collect()
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_rows):
    expected = [
        (*counts, hashlib.sha256(remaining_text.encode()).hexdigest())
        for *counts, remaining_text in brute_force_substring_dedup(sample_rows)
    ]
    assert sort_rows(repeated_passages(spark, sample_dir).collect()) == expected


@pytest.mark.parametrize(("width", "anchor_stretches"), [(35, 2000), (35, 5), (6, 20)])
def test_dedup_matches_brute_force_regardless_of_block_boundaries(
    spark, width, anchor_stretches
):
    rng = random.Random(width)
    passages = [
        generate_text(rng, size) for size in (width - 1, width, width + 1, 3 * width)
    ]
    texts = [
        f"{generate_text(rng, rng.randrange(40))} {rng.choice(passages)} {generate_text(rng, rng.randrange(40))}"
        for _ in range(120)
    ]
    for _ in range(30):
        original = generate_text(rng, 200)
        texts += [edited(rng, original, rng.randrange(1, 6)) for _ in range(3)]
    texts += [
        " ".join(rng.choices("ab", [9, 1], k=rng.randrange(150))) for _ in range(40)
    ]
    texts += ["la " * width, "ho " * (width + 1), "tick tock " * width]
    rows = make_document_rows(texts)
    deduped_df = remove_repeated_passages(
        documents(spark, rows), width, 500, anchor_stretches
    )
    assert outcome(deduped_df) == brute_force_substring_dedup(rows, width)


def test_handles_edge_case_rows(spark):
    docs_df = documents(spark, make_edge_case_rows())
    deduped_df = remove_repeated_passages(docs_df)
    assert outcome(deduped_df) == brute_force_substring_dedup(make_edge_case_rows())
    unchanged_df = deduped_df.filter("n_removed = 0").select(
        "doc_id", "text", "row", "factors"
    )
    assert unchanged_df.count() == 9
    assert unchanged_df.exceptAll(docs_df.select(*unchanged_df.columns)).isEmpty()


def test_preserves_whitespace_outside_removed_spans(spark):
    rows = make_document_rows(["Intro:\n\nx y\tz end  here", "x  y z"])
    deduped_df = remove_repeated_passages(
        documents(spark, rows), window_words=3
    ).orderBy("doc_id")
    assert [(row.text, row.spans) for row in deduped_df.collect()] == [
        ("Intro:\n\nend  here", [(1, 3)]),
        ("", [(0, 3)]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def get_parsed_positions(sequences, width):
    block = ReferenceBlock(
        np.concatenate(sequences), np.array(list(map(len, sequences)))
    )
    positions = [set() for _ in sequences]
    for sequence, offset, length in find_long_factors(
        block, np.arange(len(sequences)), width
    ).T:
        positions[sequence] |= set(range(offset, offset + length))
    return positions


def test_finds_match_spanning_two_short_factors():
    # The first sequence is parsed as [0, 1, 2] and [3, 4], which hides the match [1, 2, 3, 4].
    assert get_parsed_positions([[0, 1, 2, 3, 4], [0, 1, 2], [1, 2, 3, 4]], 4)[0] == {
        1,
        2,
        3,
        4,
    }


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=1, max_size=40), min_size=1, max_size=6
    ),
    st.integers(1, 9),
)
def test_long_factors_cover_exactly_the_repeated_windows(sequences, width):
    assert get_parsed_positions(sequences, width) == find_duplicate_positions(
        sequences, width
    )
