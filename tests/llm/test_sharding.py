"""Test that the external shuffle preserves all rows and randomizes their order."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from subsight.llm.queries import shard_assignment
from subsight.llm.scatter import assign_random_buckets
from subsight.llm.sharding import shuffle_into_shards, write_shards
from tests.llm.corpus import (
    assert_no_python_udfs,
    documents,
    sort_rows,
    make_edge_case_rows,
)


def assert_balanced_and_contiguous(rows, num_shards):
    counts = [sum(row.shard == shard for row in rows) for shard in range(num_shards)]
    assert max(counts) - min(counts) <= 1
    expected_positions = [
        (shard, slot) for shard, count in enumerate(counts) for slot in range(count)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_positions


def test_sample_corpus_shards_evenly_without_python_udfs(
    spark, sample_dir, sample_rows, writes
):
    rows = shard_assignment(spark, sample_dir).collect()
    assert_balanced_and_contiguous(rows, 16)
    encoded = {doc_id: text.encode() for doc_id, text, _ in sample_rows}
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded.items()
    }
    assert_no_python_udfs(writes)


def test_shuffle_order_is_random_and_depends_only_on_rows_and_seed(spark):
    def get_shuffled_ids(df, seed):
        shuffled_df = shuffle_into_shards(df, 7, seed, bucket_bytes=4000)
        return [
            row.id
            for row in sorted(shuffled_df.collect(), key=lambda r: (r.shard, r.slot))
        ]

    ids = get_shuffled_ids(spark.range(4000), seed=1)
    assert ids == get_shuffled_ids(spark.range(4000).repartition(5), seed=1)
    assert ids != get_shuffled_ids(spark.range(4000), seed=2)
    assert sorted(ids) == list(range(4000))
    assert abs(np.corrcoef(ids, range(4000))[0, 1]) < 0.06
    assert abs(np.mean(np.diff(ids) > 0) - 0.5) < 0.02


def test_preserves_edge_case_rows_and_all_columns(spark, tmp_path):
    docs_df = documents(spark, make_edge_case_rows()).withColumn(
        "tags", F.create_map(F.lit("id"), "doc_id")
    )
    shuffled_df = write_shards(docs_df, str(tmp_path / "odd"), 16)
    assert_balanced_and_contiguous(shuffled_df.collect(), 16)
    data_cols = [
        *(name for name in docs_df.columns if name not in ("shard", "slot", "tags")),
        "tags.id",
    ]
    assert sort_rows(shuffled_df.select(*data_cols).collect()) == sort_rows(
        docs_df.select(*data_cols).collect()
    )
    assert write_shards(documents(spark, []), str(tmp_path / "empty"), 4).isEmpty()


def test_duplicate_rows_do_not_skew_buckets(spark):
    skewed_df = spark.range(9000).select(F.greatest("id", F.lit(3000)).alias("id"))
    bucketed = assign_random_buckets(skewed_df, bucket_bytes=20_000)
    bucket_sizes = Counter(row.bucket for row in bucketed.rows.collect())
    assert bucket_sizes == dict(bucketed.sizes.collect())
    assert bucket_sizes.total() == 9000
    assert max(bucket_sizes.values()) < 1.2 * 9000 / bucketed.buckets < 3000


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(spark.range(500), str(tmp_path / "out"), shards=3, bucket_bytes=1000)
    for shard, count in enumerate([167, 167, 166]):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(count))
