"""Tests for each corpus pipeline stage, run on the previous stage's output."""

from collections import Counter

import pytest

import corpus_pipeline
from subsight.llm.queries import quality_verdicts, read_table
from subsight.sources.scratch import materialize
from tests.llm.corpus import documents, make_edge_case_rows, split_words
from tests.llm.test_jaccard_join import brute_force_clusters
from tests.llm.test_substring_dedup import brute_force_substring_dedup


def test_each_stage_produces_expected_output(spark, sample_dir, encode):
    docs_df, stage_outputs = read_table(spark, sample_dir, "documents"), []
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, sample_dir), name)
        assert docs_df.dtypes == input_dtypes
        assert docs_df.filter("n_chars != length(text)").isEmpty()
        stage_outputs.append(
            [tuple(row) for row in docs_df.select("doc_id", "text", "source").collect()]
        )
    filtered, deduplicated, trimmed, mixed = stage_outputs

    passing_rows = quality_verdicts(spark, sample_dir).filter("kept").collect()
    assert sorted(row[0] for row in filtered) == sorted(
        row.doc_id for row in passing_rows
    )
    canonical_ids = {component for _, _, component in brute_force_clusters(filtered)}
    assert sorted(row[0] for row in deduplicated) == sorted(canonical_ids)
    assert {doc_id: " ".join(split_words(text)) for doc_id, text, _ in trimmed} == {
        doc_id: remaining
        for doc_id, _, _, remaining in brute_force_substring_dedup(deduplicated)
        if remaining
    }
    assert set(mixed) < set(trimmed)
    assert set(Counter(mixed).values()) == {1, 2}
    words_before, words_after = (
        sum(len(split_words(row[1])) for row in rows) for rows in (trimmed, mixed)
    )
    assert words_after / words_before == pytest.approx(1.5, abs=0.02)

    token_counts = Counter()
    for doc_id, text, _ in mixed:
        token_counts[doc_id] += len(encode(text)) + 1
    packed_df = corpus_pipeline.run(spark, sample_dir)
    assert dict(packed_df.groupBy("doc_id").sum("length").collect()) == token_counts


@pytest.mark.parametrize(
    ("name", "among_kept", "dropped"),
    [
        ("quality_rules", {6, 7, 8, 9, None}, {1, 2, 3, 4}),
        ("near_duplicates", {1, 2, 3, 5, 6, 8, None}, {7}),
        ("substring_dedup", {1, 2, 3, 5, 9, None}, {6, 7, 8}),
        ("source_mixing", {5, 6, 7, None}, {1, 2, 3}),
        ("packing", {1, 2, 3, 5, 8, None}, set()),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, tmp_path, name, among_kept, dropped
):
    labels_df = spark.createDataFrame([(6, 1), (4, None)], "doc_id long, quality int")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, documents(spark, make_edge_case_rows()), str(tmp_path))
    doc_ids = {row.doc_id for row in result_df.collect()}
    assert among_kept <= doc_ids
    assert not dropped & doc_ids
    assert stage(spark, documents(spark, []), str(tmp_path)).isEmpty()
