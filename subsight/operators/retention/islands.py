"""Gaps-and-islands logic. An island is a continuous period with at least one active subscription.

Islands are built per customer. End dates are exclusive, so switching plans without a gap is neither
churn nor reactivation, and an island that ends on the first of a month churns in that month.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subsight.functions.dates import trunc_to_month, calendar_months_between
from subsight.functions.logic import all_not_null, is_true
from subsight.operators.core.intervals import merge_intervals

ACTIVE = "ACTIVE"
# Status history is considered reliable from this month on.
VALIDATED_FROM = date(2024, 11, 1)
# Minimum tenure in days for bands 1 to 6. Band 0 holds islands that started within the month.
TENURE_BAND_STARTS = (1, 61, 122, 213, 365, 730)


def filter_active_windows(history: DataFrame, id_col: str = "customer_id") -> DataFrame:
    """Filter the status history to active rows with a non-null ``id_col`` and start date."""
    return history.filter(
        (F.col("status") == ACTIVE) & all_not_null(id_col, "start_date")
    )


def merge_into_islands(windows: DataFrame) -> DataFrame:
    """Merge each customer's windows into numbered islands. The output can be merged again.

    An end date earlier than the start date is clamped to the start date.
    """
    start = F.col("start_date")
    end = F.col("end_date")
    clamped = windows.withColumn("end_date", F.when(end < start, start).otherwise(end))
    merged = merge_intervals(clamped, ["customer_id"], smallest=["region"])
    return merged.withColumnRenamed("stretch", "island_number")


def active_islands(history: DataFrame) -> DataFrame:
    """Return each customer's islands with their dates (null end if ongoing) and minimum region."""
    return merge_into_islands(filter_active_windows(history))


def is_zero_length_island() -> Column:
    """Return whether an island starts and ends on the same day."""
    return F.col("end_date").eqNullSafe(F.col("start_date"))


def drop_zero_length_islands(islands: DataFrame) -> DataFrame:
    """Drop zero-length islands and renumber the rest per customer."""
    customer_window = Window.partitionBy("customer_id").orderBy("start_date")
    return islands.filter(~is_zero_length_island()).withColumn(
        "island_number", F.row_number().over(customer_window)
    )


def island_months(
    islands: DataFrame,
    as_of: date,
    validated_from: date = VALIDATED_FROM,
    band_starts: Sequence[int] = TENURE_BAND_STARTS,
) -> DataFrame:
    """Explode each island into one row per month, up to the earlier of its end and ``as_of``."""
    month_span = calendar_months_between(
        "start_date", F.least("end_date", F.lit(as_of))
    )
    is_opening = F.col("age") > 0
    is_first_island = F.col("island_number") == 1
    is_churned = is_true(trunc_to_month("end_date") == F.col("month"))
    tenure_days = F.datediff("month", "start_date")
    return (
        islands.filter(month_span >= 0)
        .withColumn("age", F.explode(F.sequence(F.lit(0), month_span)))
        .withColumn("month", F.add_months(trunc_to_month("start_date"), "age"))
        .select(
            "customer_id",
            "island_number",
            "month",
            "region",
            (~is_opening & is_first_island).alias("is_new"),
            (~is_opening & ~is_first_island).alias("is_returning"),
            is_churned.alias("is_churned"),
            is_opening.alias("is_opening"),
            (~is_churned).alias("is_active"),
            F.when(is_opening, tenure_days).alias("tenure_days"),
            sum((tenure_days >= start).cast("int") for start in band_starts).alias(
                "tenure_band"
            ),
            (F.col("month") >= validated_from).alias("is_validated_month"),
        )
    )
