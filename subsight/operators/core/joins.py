"""Join helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PAIRS_PER_BUCKET = 10_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys``, treating nulls as equal like ``groupBy`` does. Key columns appear once.

    Also use this to join rows to an aggregate on a potentially hot key. A plain join would reuse
    the aggregate's partitioning, which stops Spark from splitting a skewed partition. A null-safe
    join triggers its own shuffle on both sides, so skewed partitions can be split.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), join_conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def spread_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a many-to-many inner or left join, salting high-fan-out keys across partitions.

    Adaptive query execution sizes tasks by input, so it cannot help when few rows yield many pairs.
    This join first counts the pairs per key. A hot key's left rows are salted across consecutive
    partitions, and its right rows are replicated to each of them. Both sides are read twice.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left_count = F.count_if("_is_left")
    right_count = F.count_if(~F.col("_is_left"))
    required_buckets = F.ceil(left_count / _PAIRS_PER_BUCKET * right_count)
    hot_keys = (
        left.select(*keys, F.lit(True).alias("_is_left"))
        .unionByName(right.select(*keys, F.lit(False).alias("_is_left")))
        .groupBy(*keys)
        .agg(
            F.least(required_buckets, left_count, F.lit(num_partitions)).alias(
                "_shares"
            )
        )
        .filter(F.col("_shares") > 1)
    )

    def repartition_with_salt(df: DataFrame, salt: Column) -> DataFrame:
        partition_id = F.pmod(
            F.hash(*keys) + F.col("_share"), F.lit(num_partitions)
        ).cast("int")
        return (
            null_safe_join(df, hot_keys, keys, "left")
            .withColumn("_share", salt)
            .select(*df.columns, partition_id.alias("_task"))
            .repartitionById(num_partitions, "_task")
        )

    num_buckets = F.coalesce("_shares", F.lit(1))
    row_salt = F.pmod(F.xxhash64(*left.columns), num_buckets)
    all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    joined = repartition_with_salt(left, row_salt).join(
        repartition_with_salt(right, all_salts), ["_task", *keys], how
    )
    return joined.drop("_task")
