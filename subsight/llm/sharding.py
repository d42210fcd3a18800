"""Shuffle a larger-than-memory table into shards, using only the DataFrame API.

The first pass distributes the rows uniformly into buckets that fit in memory. The second loads one
bucket per task and applies a Fisher-Yates shuffle. Concatenating the buckets gives a uniformly
random permutation of all rows (Sanders, "Random Permutations on Distributed, External and
Hierarchical Memory", 1998), which is then split into shards of equal size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subsight.llm.scatter import assign_random_buckets

# The offsets table holds two numbers per bucket. Above this limit, fall back to a shuffle join.
_MAX_BROADCAST_BUCKETS = 2_000_000


def shuffle_into_shards(
    df: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = 16 << 20
) -> DataFrame:
    """Shuffle the rows and add or replace ``shard`` and ``slot`` (contiguous from 0).

    Shard row counts differ by at most one. The same rows, seed and bucket size give the same result
    regardless of input partitioning. Each bucket is processed by one task, which needs about six
    times ``bucket_bytes`` of memory; for multi-terabyte tables, set it as high as executor memory
    allows.

    All rows are preserved, including those with nulls or very long texts. Duplicate rows are placed
    independently of each other. With fewer rows than shards, some shards are empty.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    bucketed = assign_random_buckets(df, bucket_bytes, seed, least_buckets=shards)
    (total_rows,) = bucketed.sizes.agg(F.coalesce(F.sum("count"), F.lit(1))).first()
    bucket_offset = F.sum("count").over(Window.orderBy("bucket")) - F.col("count")
    offsets_df = bucketed.sizes.select("bucket", bucket_offset.alias("before"))
    if bucketed.buckets <= _MAX_BROADCAST_BUCKETS:
        offsets_df = F.broadcast(offsets_df)

    # Spark's array shuffle is Fisher-Yates, seeded with the seed plus the partition index. Using one
    # bucket per partition and sorting its records first makes the result deterministic.
    sorted_records = F.array_sort(
        F.collect_list(F.struct("draw", "row")), _compare_by_draw
    )
    sharded_df = (
        bucketed.rows.repartitionById(bucketed.buckets, "bucket")
        .groupBy("bucket")
        .agg(sorted_records.alias("records"))
        .select(
            "bucket", F.posexplode(F.shuffle("records", seed)).alias("place", "record")
        )
        .join(offsets_df, "bucket")
        .select("record.row", (F.col("before") + F.col("place")).alias("position"))
        .withColumn("shard", F.expr(f"position * {shards} DIV {total_rows}"))
    )
    slot = F.expr(f"position - (shard * {total_rows} + {shards - 1}) DIV {shards}")
    output_row = (
        F.col("row")
        .withField("shard", F.col("shard").cast("int"))
        .withField("slot", slot)
    )
    return sharded_df.select(output_row.alias("row")).select("row.*")


def write_shards(
    df: DataFrame, path: str, shards: int, seed: int = 0, bucket_bytes: int = 16 << 20
) -> DataFrame:
    """Write ``shuffle_into_shards`` output to a new table partitioned by shard and read it back.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    shuffled_df = shuffle_into_shards(df, shards, seed, bucket_bytes)
    shuffled_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
    return df.sparkSession.read.schema(shuffled_df.schema).parquet(path)


def _compare_by_draw(left: Column, right: Column) -> Column:
    return (left["draw"] > right["draw"]).cast("int") - (
        left["draw"] < right["draw"]
    ).cast("int")
