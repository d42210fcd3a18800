"""Date interval and calendar operations.

The window functions here are skew-safe because they run over at most one row per key and day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Epoch day that marks an open-ended interval; later than any date, including 9999-12-31.
_OPEN_END_SENTINEL = 2**31 - 1


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], smallest: Sequence[str] = ()
) -> DataFrame:
    """Merge overlapping or adjacent ``[start_date, end_date)`` intervals for each key.

    A null end date means open-ended. Returns the keys, ``stretch`` (the merged interval's 1-based
    index), both dates, and the minimum of each column in ``smallest`` within the merged interval.
    """
    min_aggs = [F.min(name).alias(name) for name in smallest]
    deduped_intervals = intervals.groupBy(*keys, "start_date").agg(
        F.max(F.coalesce(F.unix_date("end_date"), F.lit(_OPEN_END_SENTINEL))).alias(
            "end_day"
        ),
        *min_aggs,
    )
    window = Window.partitionBy(*keys).orderBy("start_date")
    prior_max_end = F.max("end_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_count = F.count_if("after_gap").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        deduped_intervals.withColumn(
            "after_gap", F.unix_date("start_date") > prior_max_end
        )
        .withColumn("stretch", (gap_count + 1).cast("int"))
        .groupBy(*keys, "stretch")
        .agg(
            F.min("start_date").alias("start_date"),
            F.date_from_unix_date(
                F.nullif(F.max("end_day"), F.lit(_OPEN_END_SENTINEL))
            ).alias("end_date"),
            *min_aggs,
        )
    )


def fill_missing_periods(
    counts: DataFrame,
    keys: Sequence[str],
    period_col: str,
    granularity: str,
    end_period: Column,
) -> DataFrame:
    """Zero-fill missing periods for each key, from its first period through ``end_period``.

    ``counts`` must have one row per key and period, and all other columns must be numeric.
    ``granularity`` is ``"day"``, ``"week"`` or ``"month"``. Rows after ``end_period`` are dropped.
    """
    measure_cols = [name for name in counts.columns if name not in (*keys, period_col)]
    step = F.expr(f"interval 1 {granularity}")
    next_period = F.lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    return (
        counts.filter(F.col(period_col) <= end_period)
        .withColumn("_until", F.coalesce(F.to_date(next_period - step), end_period))
        .withColumn("_period", F.explode(F.sequence(period_col, "_until", step)))
        .select(
            *keys,
            F.col("_period").alias(period_col),
            *[
                F.when(F.col("_period") == F.col(period_col), F.col(name))
                .otherwise(0)
                .alias(name)
                for name in measure_cols
            ],
        )
    )


def cumulative_sum(delta: Column | str, keys: Sequence[str], period_col: str) -> Column:
    """Return the running total of ``delta`` per key, including the current period."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(period_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(delta).over(window)
