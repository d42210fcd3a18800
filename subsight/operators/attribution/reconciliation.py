"""Reconcile attributed conversions against source orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subsight.functions.dates import trunc_to_month
from subsight.functions.logic import is_true, percent
from subsight.operators.attribution.credit import MARKOV
from subsight.operators.attribution.extract import (
    ORDER_TYPES,
    SALES_CHANNEL,
    extract_attributed_paths,
)

# Default region for reconciliation.
REVIEW_REGION = "NA"
# Schedule and lookback window of the weekly run.
RUN_WEEKDAY = "Monday"
LOOKBACK_DAYS = 35

# Report line format: month, order type, credit, raw orders and their difference.
_REPORT_LINE = "  %s  %-8s  markov: %,8d  raw: %,8d  diff: %+d"
_WARNING_MARK = " :warning:"


def monthly_order_counts(orders: DataFrame, region: str = REVIEW_REGION) -> DataFrame:
    """Compute baseline order counts per month and campaign tag. An order can have both tags."""
    return (
        _orders_by_type(orders, region)
        .filter(F.col("is_tagged") & F.col("order_created_ts").isNotNull())
        .groupBy(trunc_to_month("order_created_ts").alias("month"), "mta_order_type")
        .agg(F.count("*").alias("raw_orders"))
    )


def reconcile_attribution(
    daily_credit: DataFrame, order_counts: DataFrame, region: str = REVIEW_REGION
) -> DataFrame:
    """Compare monthly Markov credit with raw order counts, zero-filling months missing on one side."""
    monthly_credit = (
        daily_credit.filter(F.col("region") == region)
        .groupBy(trunc_to_month("order_date").alias("month"), "mta_order_type")
        .agg(F.round(F.sum(MARKOV), 6).alias(MARKOV))
    )
    return (
        monthly_credit.join(order_counts, ["month", "mta_order_type"], "full")
        .fillna(0)
        .withColumn("diff", F.col(MARKOV) - F.col("raw_orders"))
        .withColumn(
            "pct_diff", F.bround(percent(F.col("diff"), F.col("raw_orders")), 2)
        )
    )


def reconciliation_gap_causes(
    orders: DataFrame, order_paths: DataFrame, region: str = REVIEW_REGION
) -> DataFrame:
    """Break down each month's reconciliation ``diff`` by ``cause``; contributions sum to it exactly.

    The causes are ``no_path`` (a tagged order without a path), ``no_tag`` (an untagged order with a
    path), ``extra_path`` (each additional path of an order) and ``other_month`` (the order's date
    and timestamp fall in different months, or one of them is null).
    """
    join_keys = ["order_id", "mta_order_type"]
    path_counts = extract_attributed_paths(order_paths).groupBy(*join_keys).count()
    has_path = F.col("count").isNotNull()
    is_tagged = is_true("is_tagged")
    credit_month = trunc_to_month("order_created_date")
    baseline_month = trunc_to_month("order_created_ts")

    def build_contribution(
        condition: Column, cause: str, month: Column, diff: Column | int
    ) -> Column:
        fields = (
            month.alias("month"),
            F.lit(cause).alias("cause"),
            F.lit(diff).alias("diff"),
        )
        return F.when(condition, F.struct(*fields))

    contributions = F.array(
        build_contribution(is_tagged & ~has_path, "no_path", baseline_month, -1),
        build_contribution(has_path & ~is_tagged, "no_tag", credit_month, 1),
        build_contribution(has_path, "extra_path", credit_month, F.col("count") - 1),
        build_contribution(has_path & is_tagged, "other_month", credit_month, 1),
        build_contribution(has_path & is_tagged, "other_month", baseline_month, -1),
    )
    return (
        _orders_by_type(orders, region)
        .join(path_counts, join_keys, "left")
        .select("mta_order_type", F.inline(contributions))
        .filter(F.col("month").isNotNull())
        .groupBy("month", "mta_order_type", "cause")
        .agg(F.sum("diff").alias("diff"))
        .filter(F.col("diff") != 0)
    )


def discrepancy_report(reconciliation: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Add ``is_flagged``, ``overall_status`` and ``report_line`` to a reconciliation result."""
    report_line = F.format_string(
        _REPORT_LINE,
        F.date_format("month", "yyyy-MM"),
        "mta_order_type",
        F.bround(MARKOV).cast("bigint"),
        "raw_orders",
        F.bround("diff").cast("bigint"),
    )
    warning_suffix = F.when(F.col("is_flagged"), _WARNING_MARK).otherwise("")
    status = F.when(F.bool_or("is_flagged"), "warning").otherwise("ok")
    # With one row per month and order type, the input is small enough to collect for the status.
    return (
        reconciliation.withColumn("is_flagged", F.abs("diff") > tolerance)
        .agg(
            F.collect_list(F.struct("*")).alias("rows"), status.alias("overall_status")
        )
        .select(F.inline(F.sort_array("rows")), "overall_status")
        .withColumn("report_line", F.concat(report_line, warning_suffix))
    )


def late_path_audit(
    order_paths: DataFrame,
    open_paths: DataFrame,
    orders: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Count late-arriving path rows, loaded after the last run covering them, per feed and month."""
    converting = order_paths.join(orders, "order_id").select(
        F.lit("order_paths").alias("table_name"),
        F.col("order_created_date").alias("path_date"),
        "loaded_date",
    )
    non_converting = open_paths.select(
        F.lit("open_paths").alias("table_name"),
        F.col("last_touch_date").alias("path_date"),
        "loaded_date",
    )
    first_run_date = F.next_day(F.date_sub("loaded_date", 1), RUN_WEEKDAY)
    missed_date = F.when(
        F.datediff(first_run_date, "path_date") > lookback_days, F.col("path_date")
    )
    return (
        converting.unionByName(non_converting)
        .filter(F.col("path_date").isNotNull())
        .groupBy("table_name", trunc_to_month("path_date").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            F.count(missed_date).alias("missed_rows"),
            F.max(F.datediff("loaded_date", "path_date")).alias("max_delay_days"),
            F.min(missed_date).alias("backfill_from"),
            F.max(missed_date).alias("backfill_to"),
        )
    )


def _orders_by_type(orders: DataFrame, region: str) -> DataFrame:
    """Explode in-scope orders into one row per order type, with an ``is_tagged`` flag for that type."""
    tags = F.map_from_arrays(F.lit(list(ORDER_TYPES)), F.array(*ORDER_TYPES.values()))
    is_in_scope = (F.col("unified_region") == region) & (
        F.col("sales_channel") == SALES_CHANNEL
    )
    return orders.filter(is_in_scope).select(
        "*", F.explode(tags).alias("mta_order_type", "is_tagged")
    )
