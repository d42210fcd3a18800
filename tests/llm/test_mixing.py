"""Test mix targets against iterative budget reallocation, and the splitting tree's distribution."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from subsight.llm.mixing import MixConfig, weights_by_source, plan_mix
from subsight.llm.queries import source_mix, training_recipe
from subsight.llm.splitting_tree import hypergeometric, split_quotas
from tests.llm.corpus import (
    assert_no_python_udfs,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def compute_expected_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sources)}
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            s: budget * weight / sum(weights.values()) for s, weight in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def assert_meets_targets(actual, input_rows):
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in set(input_rows):
        sizes[source] += len(split_words(text))
    targets = compute_expected_targets(sizes)
    assert sort_rows((row.doc_id, row.size) for row in actual) == sort_rows(
        (doc_id, len(split_words(text))) for doc_id, text, _ in set(input_rows)
    )
    for row in actual:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert dict(sampled_words) == pytest.approx(targets, abs=0.501)


def test_sample_corpus_meets_targets_without_python_udfs(
    spark, sample_dir, sample_rows, writes
):
    assert_meets_targets(source_mix(spark, sample_dir).collect(), sample_rows)
    assert_no_python_udfs(writes)


def test_edge_case_rows_meet_targets_and_planned_word_counts(spark):
    rows = [*make_edge_case_rows(), (30, None, "void")]
    docs = documents(spark, rows)
    mix = plan_mix(docs, training_recipe())
    assert_meets_targets(mix.taken_per_document().collect(), rows)
    samples = mix.apply_to(docs).collect()
    assert len(samples) == mix.picks.count()
    for sample in samples:
        assert len(split_words(sample.row.text)) == sample.taken
        assert any(text.startswith(sample.row.text) for _, text, _ in rows if text)


def test_empty_input_returns_empty_mix(spark):
    assert (
        plan_mix(documents(spark, []), training_recipe()).taken_per_document().isEmpty()
    )


def test_shards_match_source_weights_and_are_deterministic(spark):
    rng = random.Random(4)
    sources = rng.choices(["web", "books", "spam"], [6, 3, 1], k=1500)
    rows = [
        (n, generate_text(rng, rng.randrange(1, 20)), source)
        for n, source in enumerate(sources)
    ]
    docs = documents(spark, rows)
    weight = weights_by_source({"web": 1, "books": 1})
    config = MixConfig(
        weight, whole_documents=True, block_words=20, shard_words=3100, least_shards=1
    )
    samples = plan_mix(docs, config).picks.collect()
    assert sort_rows(samples) == sort_rows(
        plan_mix(docs.repartition(7), config).picks.collect()
    )

    assert all(sample.taken == sample.size for sample in samples)
    assert len({(s.shard, s.block_slot, s.block_offset) for s in samples}) == len(
        samples
    )
    word_counts_by_shard = defaultdict(Counter)
    for sample in samples:
        word_counts_by_shard[sample.shard][sample.key.source] += sample.taken
    assert sorted(word_counts_by_shard) == list(range(5))
    for word_counts in word_counts_by_shard.values():
        assert word_counts.keys() == {"web", "books"}
        assert word_counts["web"] / word_counts.total() == pytest.approx(0.5, abs=0.15)


def test_splits_quotas_into_contiguous_ranges_with_hypergeometric_counts(spark):
    quotas = {"a": 30_000, "b": 9_000, "c": 1, None: 1_000}
    num_shards = 300
    quotas_df = spark.createDataFrame(
        list(quotas.items()), "source string, blocks long"
    )
    ranges = split_quotas(quotas_df, num_shards, seed=5).orderBy("shard").collect()
    blocks_by_source = Counter()
    blocks_by_shard = Counter()
    for shard, source, first_block, num_blocks in ranges:
        assert first_block == blocks_by_source[source]
        blocks_by_source[source] += num_blocks
        blocks_by_shard[shard] += num_blocks
    assert blocks_by_source == quotas
    assert (len(blocks_by_shard), set(blocks_by_shard.values())) == (
        num_shards,
        {133, 134},
    )
    variance = np.var([row.blocks for row in ranges if row.source == "b"])
    assert variance == pytest.approx(133.3 * 0.225 * 0.775, rel=0.25)


@pytest.mark.parametrize(
    ("good", "bad", "draws"), [(5, 7, 6), (300, 20, 310), (4, 0, 2), (0, 0, 0)]
)
def test_samples_follow_hypergeometric_distribution(spark, good, bad, draws):
    params = [F.lit(number).cast("long") for number in (good, bad, draws)]
    counts = dict(
        spark.range(8000)
        .groupBy(hypergeometric(*params, F.col("id")))
        .count()
        .collect()
    )
    for outcome in range(draws + 1):
        num_combinations = math.comb(good, outcome) * math.comb(bad, draws - outcome)
        assert num_combinations or outcome not in counts
        probability = num_combinations / math.comb(good + bad, draws)
        assert counts.get(outcome, 0) / 8000 == pytest.approx(probability, abs=0.02)
