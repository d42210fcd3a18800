"""Test token spans against the tokenizer library and attribution against a per-token reference."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from subsight.llm.queries import tokens_per_line
from subsight.llm.token_counts import (
    SECTIONS_TYPE,
    CrossingRule,
    attribute_tokens,
    concat_fields_with_sections,
    line_sections,
    count_tokens_by_section,
)
from subsight.llm.tokenizer import Tokenizer
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, generate_text

TEXT_FRAGMENTS = [
    *"ab Z19'.,!\n\t\r\x00\x1c\x85  éß日🙂",
    "'ll",
    "  ",
    "the",
    "<|endoftext|>",
]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))
def test_ids_and_spans_match_reference_tokenizer(tokenizer, encode, text):
    assert tokenizer.encode(text).tolist() == encode(text).ids
    assert list(zip(*tokenizer.spans(text), strict=True)) == encode(text).offsets


def test_encodes_very_long_whitespace_run(tokenizer):
    assert len(tokenizer.encode(" " * 1_100_000 + "x")) == 1_100_000


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer.load(spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


@pytest.mark.parametrize("rule", CrossingRule)
def test_attribution_matches_per_character_reference(tokenizer, rule):
    rng = random.Random(1)
    for _ in range(200):
        text = generate_text(rng, 12) + " understanding 🙂日本"
        offsets = range(-2, len(text) + 3)
        bounds = [sorted(rng.choices(offsets, k=2)) for _ in range(rng.randrange(12))]
        bounds = [
            (start, min(end, start + rng.choice([1, 3, 50]))) for start, end in bounds
        ]
        sorted_sections = sorted(
            range(len(bounds)), key=lambda section: bounds[section][0]
        )
        section_by_char = [
            next(
                (s for s in sorted_sections if bounds[s][0] <= offset < bounds[s][1]),
                None,
            )
            for offset in range(len(text))
        ]
        expected = np.zeros((2, len(bounds) + 1), int)
        for start, end in zip(*tokenizer.spans(text), strict=True):
            overlaps = [
                section for section in section_by_char[start:end] if section is not None
            ] or [-1]
            choices = {
                "first": overlaps[0],
                "last": overlaps[-1],
                "largest_overlap": max(overlaps, key=overlaps.count),
            }
            assigned = choices[rule]
            expected[:, assigned] += [
                1,
                assigned >= 0 and overlaps.count(assigned) < end - start,
            ]
        starts, ends = np.array(bounds, int).reshape(-1, 2).T
        assert (
            attribute_tokens(*tokenizer.spans(text), starts, ends, rule) == expected
        ).all()


def test_line_token_counts_sum_to_document_total(
    spark, sample_dir, sample_rows, encode
):
    totals_df = (
        tokens_per_line(spark, sample_dir)
        .groupBy("doc_id", "doc_tokens")
        .sum("n_tokens")
    )
    token_counts = {doc_id: len(encode(text)) for doc_id, text, _ in sample_rows}
    assert sort_rows(totals_df.collect()) == sort_rows(
        (key, n, n) for key, n in token_counts.items()
    )


@pytest.mark.parametrize(
    ("rule", "counts"),
    [("first", (1, 1)), ("last", (0, 2)), ("largest_overlap", (0, 2))],
)
def test_crossing_rule_assigns_token_spanning_two_fields(
    spark, tokenizer, rule, counts
):
    fields_df = spark.createDataFrame(
        [(1, "He", "llo world")], ["doc_id", "title", "body"]
    )
    text, sections = concat_fields_with_sections(["title", "body"], separator="")
    result_df = count_tokens_by_section(
        fields_df.withColumn("text", text), sections, tokenizer, rule
    )
    assert result_df.select("name", "start", "end", "n_tokens").collect() == [
        ("title", 0, 2, counts[0]),
        ("body", 2, 11, counts[1]),
    ]


def test_unattributed_tokens_are_counted_under_null_section(spark, tokenizer):
    rows = [(1, "a b c", [("x", 0, 1), None, ("y", None, 5)]), (2, "a b", None)]
    docs_df = spark.createDataFrame(
        rows, f"doc_id long, text string, parts {SECTIONS_TYPE}"
    )
    result_df = count_tokens_by_section(docs_df, F.col("parts"), tokenizer)
    counts = sort_rows(result_df.select("doc_id", "section", "n_tokens").collect())
    assert counts == [(1, 0, 1), (1, 1, 0), (1, 2, 0), (1, None, 2), (2, None, 2)]


def test_handles_edge_case_rows(spark, tokenizer, encode):
    result_df = count_tokens_by_section(
        documents(spark, make_edge_case_rows()), line_sections("text"), tokenizer
    )
    expected = Counter()
    for doc_id, text, _ in make_edge_case_rows():
        expected[doc_id] += len(encode(text))
    assert dict(result_df.groupBy("doc_id").sum("n_tokens").collect()) == dict(expected)
    assert result_df.filter("doc_id = 1").collect() == [
        (1, None, None, None, None, 0, 0, 0)
    ]
    assert count_tokens_by_section(
        documents(spark, []), line_sections("text"), tokenizer
    ).isEmpty()
