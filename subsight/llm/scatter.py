"""Distribute rows uniformly into buckets that each fit in task memory, using the DataFrame API.

A row's bucket is derived from a seeded hash of its values, so it is deterministic across runs and
task retries. Duplicate rows are numbered first, so any number of them are bucketed independently.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from subsight.llm.columns import compute_num_partitions, row_as_struct
from subsight.sources.scratch import materialize, replace_materialized

_BYTES_PER_COLUMN = 16
_COPY_BATCH_SIZE = 1024


class BucketedRows(NamedTuple):
    """``rows`` has ``bucket``, ``draw`` (the hash) and ``row``; ``sizes`` has per-bucket counts."""

    buckets: int
    rows: DataFrame
    sizes: DataFrame


def assign_random_buckets(
    df: DataFrame, bucket_bytes: int, seed: int = 0, least_buckets: int = 1
) -> BucketedRows:
    """Estimate the input size in one pass and assign rows to buckets of about ``bucket_bytes``."""
    hash_cols = _to_hashable_columns(df.schema)
    row_bytes = sum(
        (
            F.coalesce(F.octet_length(column.cast("string")), F.lit(0))
            for column in hash_cols
        ),
        F.lit(_BYTES_PER_COLUMN * len(hash_cols)).cast("long"),
    )
    row_hash = F.xxhash64(F.lit(seed), "copy", *hash_cols).alias("draw")

    wrapped_df = df.select(row_as_struct(df), F.lit(0).cast("long").alias("copy"))
    hashes_df = materialize(
        wrapped_df.select(row_hash, row_bytes.alias("size")), "draws"
    )
    total_bytes, num_duplicates = hashes_df.agg(
        F.sum("size"), F.count("*") - F.count_distinct("draw")
    ).first()
    if num_duplicates:
        wrapped_df = _number_duplicates(wrapped_df, hash_cols)
        hashes_df = replace_materialized(
            hashes_df, wrapped_df.select(row_hash), "draws"
        )

    num_buckets = max(least_buckets, compute_num_partitions(total_bytes, bucket_bytes))
    bucket = F.pmod("draw", F.lit(num_buckets)).cast("int").alias("bucket")
    return BucketedRows(
        num_buckets,
        wrapped_df.select(row_hash, "row").select(bucket, "*"),
        hashes_df.groupBy(bucket).count(),
    )


def _to_hashable_columns(schema: StructType) -> list[Column]:
    """Return the fields of ``row`` as hashable, groupable columns, with nested types as JSON."""
    columns = [F.col("row")[field.name] for field in schema]
    return [
        column if isinstance(field.dataType, AtomicType) else F.to_json(F.array(column))
        for field, column in zip(schema, columns, strict=True)
    ]


def _number_duplicates(wrapped_df: DataFrame, hash_cols: list[Column]) -> DataFrame:
    """Give duplicate rows distinct ``copy`` indices, spreading large groups across tasks."""
    counts_df = wrapped_df.groupBy(*hash_cols).agg(
        F.first("row").alias("row"), F.count("*").alias("n")
    )
    distinct_df = materialize(counts_df.select("row", "n"), "distinct-rows")
    batch_size = F.lit(_COPY_BATCH_SIZE)
    last_index = F.col("n") - 1
    extra_batches_df = (
        distinct_df.filter(F.col("n") > batch_size)
        .withColumn("first", F.explode(F.sequence(batch_size, last_index, batch_size)))
        .repartition(F.xxhash64("first", *hash_cols))
    )
    batches_df = distinct_df.withColumn("first", F.lit(0)).unionByName(extra_batches_df)
    copy_indices = F.sequence(
        "first", F.least(F.col("first") + batch_size - 1, last_index)
    )
    return batches_df.select("row", F.explode(copy_indices).alias("copy"))
