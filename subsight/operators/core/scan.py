"""Skew-tolerant running aggregates and as-of joins that split hot keys across tasks.

A window partitioned by customer or person sends all rows of a house account or a shared kiosk to
one task. This module range-partitions such keys into consecutive chunks, scans each chunk
independently, then combines the result with the totals of the preceding chunks. Hot keys are
detected by sampling, which affects only partitioning: the result is always exact.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subsight.operators.core.joins import null_safe_join
from subsight.sources.scratch import materialize

# A key is hot if its estimated row count reaches this and exceeds an average shuffle partition.
HOT_KEY_SETTING = "spark.subsight.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Ascending chunk ID within a hot key; null for keys that are not split.
CHUNK_COLUMN = "_chunk"
# In a DataFrame that estimates another's key distribution, the number of rows each row represents.
WEIGHT_COLUMN = "_weight"

# Only the largest keys are split, which bounds all broadcasts below: the hot keys, and the chunk
# totals (hot keys plus shuffle partitions). Any other key holds less than 0.01% of the rows.
_MAX_HOT_KEYS = 10_000
_SAMPLED_ROWS_AT_THRESHOLD = 32


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate computed per chunk with ``aggregate`` and merged with ``combine``."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_min(value: Column) -> RunningAggregate:
    """Build a running minimum that ignores nulls."""
    return RunningAggregate(value, F.min, F.least)


def running_max(value: Column) -> RunningAggregate:
    """Build a running maximum ignoring nulls. A struct led by the sort key gives the last row."""
    return RunningAggregate(value, F.max, F.greatest)


def running_sum(value: Column) -> RunningAggregate:
    """Build a running sum that ignores nulls."""
    return RunningAggregate(value, F.sum, lambda a, b: F.coalesce(a + b, a, b))


@dataclass(frozen=True)
class ChunkedTimeline:
    """Rows with a per-key ordering, where hot keys are split into chunks by ``CHUNK_COLUMN``."""

    rows: DataFrame
    keys: Sequence[str]
    order_by: Sequence[str]
    has_hot_keys: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        shaped_like: DataFrame | None = None,
    ) -> Self:
        """Detect hot keys in one pass over the key columns of ``df`` and split them into chunks.

        If ``df`` is expensive, pass a cheaper ``shaped_like`` with a similar key distribution, or
        with row counts in ``WEIGHT_COLUMN``; ``df`` is then computed only once. Rows that tie on
        ``order_by`` stay in the same chunk, so deduplicate first.
        """
        hot_keys = _find_hot_keys(df if shaped_like is None else shaped_like, keys)
        if hot_keys is not None and shaped_like is not None:
            df = materialize(df, "timeline")
        unchunked_rows = df.withColumn(CHUNK_COLUMN, F.lit(None).cast("int"))
        if hot_keys is None:
            return cls(unchunked_rows, keys, order_by, has_hot_keys=False)
        # Materialize so that every reader and retried task sees the same chunk assignments.
        chunked_rows = materialize(
            null_safe_join(df, F.broadcast(hot_keys), keys, "left_semi")
            .repartitionByRange(*keys, *order_by)
            .withColumn(CHUNK_COLUMN, F.spark_partition_id()),
            "chunks",
        )
        non_hot_rows = null_safe_join(
            unchunked_rows, F.broadcast(hot_keys), keys, "left_anti"
        )
        return cls(
            non_hot_rows.unionByName(chunked_rows), keys, order_by, has_hot_keys=True
        )

    def look_up(self, lookup: DataFrame, on: str) -> Self:
        """Left join a lookup table, which must have at most one row per value of ``on``."""
        return replace(self, rows=self.rows.join(lookup, on, "left"))

    def scan(
        self, aggregates: Mapping[str, RunningAggregate], backward: bool = False
    ) -> DataFrame:
        """Add aggregates over each key's preceding rows, or following rows if ``backward``.

        The current row is excluded, and an aggregate is null when its window frame is empty.
        """
        chunk_keys = [*self.keys, CHUNK_COLUMN]
        if not self.has_hot_keys:
            return _add_running_aggregates(
                self.rows, self.keys, self.order_by, aggregates, backward
            )

        carry_aggs = {f"_carried_{name}": agg for name, agg in aggregates.items()}
        chunk_totals = (
            self.rows.filter(F.col(CHUNK_COLUMN).isNotNull())
            .groupBy(*chunk_keys)
            .agg(
                *[
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in carry_aggs.items()
                ]
            )
        )
        carry_totals = _add_running_aggregates(
            chunk_totals,
            self.keys,
            [CHUNK_COLUMN],
            _rebind_aggregates(carry_aggs),
            backward,
        )
        partial_results = _add_running_aggregates(
            self.rows, chunk_keys, self.order_by, aggregates, backward
        )
        combined_cols = {
            name: agg.combine(F.col(f"_carried_{name}"), F.col(name))
            for name, agg in aggregates.items()
        }
        return (
            null_safe_join(
                partial_results, F.broadcast(carry_totals), chunk_keys, "left"
            )
            .withColumns(combined_cols)
            .drop(*carry_aggs)
        )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    aggregates: Mapping[str, RunningAggregate],
    *,
    inclusive: bool = True,
    forward: bool = False,
    shaped_like: DataFrame | None = None,
) -> DataFrame:
    """For each left row, aggregate the right rows with the same key up to its timestamp.

    With ``forward``, aggregate from that timestamp onward instead. ``inclusive`` controls whether
    equal timestamps match. Null keys match each other; null timestamps match nothing.

    Both sides are unioned and scanned in time order, so the cost per key is the sum of their sizes
    rather than the product, as in a range join. ``shaped_like`` estimates the key distribution of
    both sides combined; see ``ChunkedTimeline.of``.
    """
    payload_cols = [name for name in left.columns if name not in keys]
    left_rows = left.select(
        *keys,
        F.col(left_time_col).alias("_time"),
        F.lit(1 if inclusive != forward else -1).alias("_side"),
        F.struct(*payload_cols).alias("_left"),
    )
    right_rows = right.filter(F.col(right_time_col).isNotNull()).select(
        *keys,
        F.col(right_time_col).alias("_time"),
        F.lit(0).alias("_side"),
        *[agg.value.alias(name) for name, agg in aggregates.items()],
    )
    # The tie-breaker does not affect results; it lets rows with equal timestamps span chunks.
    unioned = left_rows.unionByName(right_rows, allowMissingColumns=True).withColumn(
        "_tie", F.hash("_left", *aggregates)
    )
    key_distribution = unioned if shaped_like is None else shaped_like
    timeline = ChunkedTimeline.of(
        unioned, keys, ["_time", "_side", "_tie"], key_distribution
    )
    return (
        timeline.scan(_rebind_aggregates(aggregates), backward=forward)
        .filter(F.col("_side") != 0)
        .select(
            *[name if name in keys else f"_left.{name}" for name in left.columns],
            *[
                F.when(F.col("_time").isNotNull(), F.col(name)).alias(name)
                for name in aggregates
            ],
        )
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], key_counts: DataFrame
) -> DataFrame:
    """Inner join to a table with few rows per key, salting hot keys to spread their sort.

    Adaptive query execution only splits partitions that are hundreds of megabytes compressed and
    several times the median size. This join hashes a hot key's rows into salt buckets of about
    ``HOT_KEY_SETTING`` rows and replicates its ``lookup`` rows to each. ``key_counts`` has one row
    per key, with its ``df`` row count in ``WEIGHT_COLUMN``; it does not affect the result.
    """
    spark = df.sparkSession
    required_buckets = F.ceil(F.col(WEIGHT_COLUMN) / _get_hot_key_threshold(spark))
    bucket_counts = key_counts.select(*keys, required_buckets.alias("_slices")).filter(
        F.col("_slices") > 1
    )
    top_keys = bucket_counts.orderBy(F.desc("_slices")).limit(_MAX_HOT_KEYS).toArrow()
    if not top_keys.num_rows:
        return df.join(lookup, list(keys))
    hot_keys = F.broadcast(spark.createDataFrame(top_keys, bucket_counts.schema))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(hot_keys, list(keys), "left")
            .withColumn("_slice", salt)
            .drop("_slices")
        )

    num_buckets = F.coalesce("_slices", F.lit(1))
    row_salt = F.pmod(F.xxhash64(*df.columns), num_buckets)
    all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    return (
        add_salt(df, row_salt)
        .join(add_salt(lookup, all_salts), [*keys, "_slice"])
        .drop("_slice")
    )


def _rebind_aggregates(
    aggregates: Mapping[str, RunningAggregate],
) -> dict[str, RunningAggregate]:
    """Rebind each aggregate to read its input from the column with the same name."""
    return {name: replace(agg, value=F.col(name)) for name, agg in aggregates.items()}


def _add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    backward: bool,
) -> DataFrame:
    sort_cols = map(F.desc if backward else F.asc, order_by)
    window = (
        Window.partitionBy(*keys)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {
            name: agg.aggregate(agg.value).over(window)
            for name, agg in aggregates.items()
        }
    )


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hot keys to split, or None if there are none."""
    spark = df.sparkSession
    threshold = _get_hot_key_threshold(spark)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys_df = df.select(*keys)
    if WEIGHT_COLUMN not in df.columns:
        sample_rate = min(1.0, _SAMPLED_ROWS_AT_THRESHOLD / threshold)
        df = keys_df.sample(sample_rate, seed=0).withColumn(
            WEIGHT_COLUMN, F.lit(1 / sample_rate)
        )
    # The grand total sorts first, followed by keys in descending order of row count.
    key_counts = (
        df.groupingSets([[], list(keys)], *keys)
        .agg(F.sum(WEIGHT_COLUMN).alias("_rows"), F.grouping_id().alias("_is_total"))
        .filter(F.col("_rows") >= threshold)
        .orderBy(F.desc("_is_total"), F.desc("_rows"))
        .limit(1 + _MAX_HOT_KEYS)
        .toArrow()
    )
    row_counts = key_counts["_rows"].to_pylist()
    num_hot_keys = sum(
        count * num_partitions > row_counts[0] for count in row_counts[1:]
    )
    if not num_hot_keys:
        return None
    return spark.createDataFrame(
        key_counts.slice(1, num_hot_keys).select(keys), keys_df.schema
    )
