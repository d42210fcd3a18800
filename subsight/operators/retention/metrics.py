"""Subscriber balance and flow metrics, aggregated from island months by any of their columns."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subsight.functions.dates import trunc_to_month
from subsight.functions.logic import sum_columns
from subsight.operators.quality import compare_reports

COUNT_COLUMNS = (
    "opening",
    "new_subscribers",
    "returning_subscribers",
    "churned",
    "active",
)
FLOW_COLUMNS = ("new_subscribers", "returning_subscribers", "churned", "net_change")
GRAINS = ("month", "quarter", "year", "all")
# Maps each slice name to its grouping columns.
SLICES = {
    "total": (),
    "region": ("region",),
    "band": ("tenure_band",),
    "region_band": ("region", "tenure_band"),
}
_MONTHS_PER_GRAIN = {"month": 1, "quarter": 3, "year": 12}


def churn_rate(churned_col: str = "churned") -> Column:
    """Return churned divided by opening subscribers, or null if the opening count is zero."""
    return F.try_divide(churned_col, "opening")


def compute_subscriber_metrics(
    monthly_islands: DataFrame, by: Sequence[str] = ("region",)
) -> DataFrame:
    """Compute monthly opening, new, returning, churned and active island counts and churn rate."""
    new, returning, churned = map(F.count_if, ("is_new", "is_returning", "is_churned"))
    counts = monthly_islands.groupBy("month", *by, "is_validated_month").agg(
        F.count_if("is_opening").alias("opening"),
        new.alias("new_subscribers"),
        returning.alias("returning_subscribers"),
        churned.alias("churned"),
        (new + returning - churned).alias("net_change"),
        F.count_if("is_active").alias("active"),
    )
    return counts.select(
        "month",
        *by,
        "opening",
        *FLOW_COLUMNS,
        "active",
        churn_rate().alias("churn_rate"),
        "is_validated_month",
    )


def tenure_band_churn(
    monthly_islands: DataFrame, by: Sequence[str] = ("region",)
) -> DataFrame:
    """Compute monthly churn by subscriber tenure band at the start of the month."""
    group_cols = list(dict.fromkeys([*by, "tenure_band"]))
    return compute_subscriber_metrics(monthly_islands, group_cols).select(
        "month", *group_cols, "opening", "churned", "churn_rate"
    )


def starter_churn(
    monthly_islands: DataFrame, by: Sequence[str] = ("region",)
) -> DataFrame:
    """Compute the share of new and of returning subscribers who churn in their start month.

    These subscribers are never in an opening balance, so tenure band churn rates exclude them.
    """
    island_kind = (
        F.when(F.col("is_new"), "new").otherwise("returning").alias("island_kind")
    )
    return (
        monthly_islands.filter(~F.col("is_opening"))
        .groupBy("month", *by, island_kind)
        .agg(F.count("*").alias("started"), F.count_if("is_churned").alias("churned"))
        .withColumn("churn_rate", F.col("churned") / F.col("started"))
    )


def compare_year_over_year(
    metrics: DataFrame, as_of: date, by: Sequence[str] = ("region",)
) -> DataFrame:
    """Compare each monthly count with its prior-year value, which is zero if missing."""
    shifted_month = F.add_months("month", 12)
    prior_year_metrics = metrics.filter(shifted_month <= as_of).withColumn(
        "month", shifted_month
    )
    return compare_reports(
        metrics, prior_year_metrics, ["month", *by], COUNT_COLUMNS
    ).withColumnsRenamed(
        {"baseline": "prior_year_value", "gap": "change", "gap_pct": "change_pct"}
    )


def build_metrics_cube(
    monthly_islands: DataFrame,
    as_of: date,
    grains: Sequence[str] = GRAINS,
    slices: Sequence[str] = tuple(SLICES),
) -> DataFrame:
    """Apply ``roll_up_periods`` to every grain and slice. Dimensions not in ``slice_by`` are null.

    Island months are aggregated once for the most granular slice; the others are summed from it.
    """
    dimension_cols = SLICES["region_band"]
    slice_structs = [
        F.struct(
            F.lit(name).alias("slice_by"),
            *[
                F.when(F.lit(key in SLICES[name]), F.col(key)).alias(key)
                for key in dimension_cols
            ],
        )
        for name in _filter_requested(slices, SLICES)
    ]
    sliced = compute_subscriber_metrics(monthly_islands, dimension_cols).select(
        "month", "opening", *FLOW_COLUMNS, "active", F.inline(F.array(*slice_structs))
    )
    return roll_up_periods(sliced, as_of, ["slice_by", *dimension_cols], grains)


def roll_up_periods(
    metrics: DataFrame,
    as_of: date,
    by: Sequence[str] = ("region",),
    grains: Sequence[str] = GRAINS[1:],
) -> DataFrame:
    """Roll up monthly metrics to the requested subset of ``GRAINS``.

    Flows are additive over time, but balances are not: opening comes from the period's first month
    and active from its last. The churn rate of a long period can therefore exceed one.
    """
    as_of_month = trunc_to_month(F.lit(as_of))

    def build_period_struct(grain: str) -> Column:
        first_month = (
            F.lit(None).cast("date") if grain == "all" else F.trunc("month", grain)
        )
        last_month = (
            as_of_month
            if grain == "all"
            else F.add_months(first_month, _MONTHS_PER_GRAIN[grain] - 1)
        )
        return F.struct(
            F.lit(grain).alias("grain"),
            first_month.alias("period_start"),
            F.least(last_month, as_of_month).alias("period_end"),
        )

    def sum_for_month(measure: str, month_col: str) -> Column:
        return F.sum(
            F.when(F.col("month") == F.col(month_col), F.col(measure)).otherwise(0)
        )

    periods = map(build_period_struct, _filter_requested(grains, GRAINS))
    earliest_month = F.min("month").over(Window.partitionBy("grain"))
    return (
        metrics.select("*", F.inline(F.array(*periods)))
        .withColumn("period_start", F.coalesce("period_start", earliest_month))
        .groupBy("grain", "period_start", *by)
        .agg(
            sum_for_month("opening", "period_start").alias("opening"),
            *sum_columns(*FLOW_COLUMNS),
            sum_for_month("active", "period_end").alias("active"),
        )
        .withColumn("churn_rate", churn_rate())
    )


def _filter_requested(
    requested: Sequence[str], supported: Collection[str]
) -> list[str]:
    if not requested or not set(requested) <= set(supported):
        raise ValueError(
            f"choose one or more of {', '.join(supported)}, not {list(requested)}"
        )
    return [name for name in supported if name in requested]
